"""Ingest jobs: store valid readings, quarantine the rest, and reconcile a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import ingest as I
from emberflow.operators.fence import filter_computed
from emberflow.operators.readings import MESSAGE_KEY, by_record, distinct_messages
from emberflow.sources.tables import read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = [
    "ingest_sensor_messages",
    "ingest_rejects",
    "ingest_audit",
    "reject_counts_by_reason",
    "backfill_legacy_dump",
    "stamp_producer_payloads",
    "duplicate_landing_report",
]


def _now(now: datetime | None) -> Column | None:
    return None if now is None else F.lit(now).cast("timestamp_ntz")


def _validated(spark: SparkSession, data_dir: str, now: datetime | None, extra: tuple[str, ...] = ()) -> DataFrame:
    msgs = by_record(read_table(spark, data_dir, "sensor_messages").select(*MESSAGE_KEY, "raw", *extra))
    return I.validate_messages(msgs, _now(now))


def ingest_sensor_messages(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Stored readings: one row per distinct record that passes validation.

    ``now`` (site wall clock) stands in for a missing reading time; by default the
    time of the run.
    """
    return distinct_messages(I.stored_rows(_validated(spark, data_dir, now)))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records ingest refuses, each with the first reason that applies."""
    return distinct_messages(I.rejected_messages(_validated(spark, data_dir, None)))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reconciliation: landed rows, distinct records, stored, rejected, forwarded.

    Copies are folded per record first (one shuffle of two narrow columns), then a
    single global aggregate counts the outcomes.
    """
    v = _validated(spark, data_dir, None)
    per_record = v.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reason").isNull()).alias("stored"),
    )
    return per_record.agg(
        F.sum("copies").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("stored")).alias("stored"),
        F.count_if(~F.col("stored")).alias("rejected"),
        F.count_if(F.col("stored")).alias("forwarded"),
    )


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per UTC day of broker time and reason."""
    v = _validated(spark, data_dir, None, extra=("broker_ts",))
    rej = filter_computed(v.select(*MESSAGE_KEY, "reason", "broker_ts"), F.col("reason").isNotNull())
    one = distinct_messages(rej)
    # The session renders time in UTC, so this is the UTC calendar day.
    return one.groupBy(F.to_date("broker_ts").alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects"))


def backfill_legacy_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and parse the lines of an old text dump; null where a line is unreadable."""
    return I.parse_legacy_dump(read_table(spark, data_dir, "legacy_dump").select("line_no", "line"))


def stamp_producer_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor payloads wrapped in the message envelope, ready to publish."""
    payloads = read_table(spark, data_dir, "raw_payloads").select("payload_id", "emitted_at", "device_no", "payload")
    return I.stamp_envelope(payloads)


def duplicate_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries per partition and UTC day of arrival.

    landed_rows counts table rows; records distinct (topic_partition, msg_offset);
    extra_copies = landed_rows - records (records landed more than once); resent_records
    counts records whose non-null text also landed under another position. Texts are
    compared by a SHA-256 digest made at the scan. Digests are counted with a map-side-combined aggregate and
    joined back, so one repeated very often is split by the skew-join handling instead of one task.
    """
    msgs = read_table(spark, data_dir, "sensor_messages").select(
        *MESSAGE_KEY, "broker_ts", F.unhex(F.sha2("raw", 256)).alias("text"))
    # Copies of a record are identical rows, so grouping by the whole row is grouping
    # by record, and keeps the aggregate hash-based.
    per_record = msgs.groupBy(*MESSAGE_KEY, "broker_ts", "text").agg(F.count(F.lit(1)).alias("copies"))
    texts = per_record.filter(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("positions"))
    resent = texts.filter(F.col("positions") > 1).select("text", F.lit(True).alias("resent"))
    flagged = per_record.join(resent, "text", "left")
    return flagged.groupBy("topic_partition", F.to_date("broker_ts").alias("day")).agg(
        F.sum("copies").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.coalesce(F.col("resent"), F.lit(False))).alias("resent_records"),
    )


# Reference SQL (DuckDB) stating what jobs of this module return.
DUPLICATE_LANDING_REPORT_SQL = """
WITH per_record AS (
  SELECT topic_partition, msg_offset, broker_ts, raw, count(*) AS copies
  FROM sensor_messages GROUP BY ALL
), resent AS (
  SELECT raw FROM per_record WHERE raw IS NOT NULL GROUP BY raw HAVING count(*) > 1
)
SELECT topic_partition, CAST(timezone('UTC', broker_ts) AS DATE) AS day,
       sum(copies) AS landed_rows, count(*) AS records, sum(copies) - count(*) AS extra_copies,
       count(*) FILTER (WHERE resent.raw IS NOT NULL) AS resent_records
FROM per_record LEFT JOIN resent USING (raw)
GROUP BY ALL
"""
