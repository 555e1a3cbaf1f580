"""Rule detection jobs over landed sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberflow.operators import readings as R
from emberflow.operators.fence import filter_computed
from emberflow.operators.encode import rule_message
from emberflow.sources.tables import read_table
from emberflow.plans import sqltext as Q

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = [
    "detect_fire_risk",
    "dead_letter_messages",
    "abnormal_readings",
    "rule_result_messages",
    "rules_over_stored_readings",
    "device_risk_summary",
    "detection_counts_per_window",
    "late_reading_lag",
    "device_silence_report",
    "reading_cadence_gaps",
]


def messages(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Landed records (key, raw text and ``extra`` columns)."""
    table = read_table(spark, data_dir, "sensor_messages")
    return R.by_record(table.select(*R.MESSAGE_KEY, "raw", *extra))


def detect_fire_risk(spark: SparkSession, data_dir: str, rule: R.RiskRule = R.RiskRule()) -> DataFrame:
    """Classify every landed message as fire risk or normal; unreadable ones become
    error records. One row per distinct (topic_partition, msg_offset)."""
    msgs = messages(spark, data_dir)
    return R.distinct_messages(R.classify_messages(msgs, rule))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages rule detection cannot read, with their text, for inspection and replay."""
    msgs = messages(spark, data_dir)
    parsed = R.with_parsed_message(msgs).withColumn("error", R.detection_error())
    dead = filter_computed(parsed.select(*R.MESSAGE_KEY, "error", F.col("raw").alias("original_data")),
                           F.col("error").isNotNull())
    return R.distinct_messages(dead)


def abnormal_readings(spark: SparkSession, data_dir: str, gate: R.AbnormalGate = R.AbnormalGate()) -> DataFrame:
    """Readable readings that pass the abnormal gate, with the raw text a scorer gets."""
    return R.distinct_messages(_abnormal(spark, data_dir, gate))


def _abnormal(spark: SparkSession, data_dir: str, gate: R.AbnormalGate) -> DataFrame:
    msgs = messages(spark, data_dir)
    parsed = R.with_parsed_message(msgs).withColumn("error", R.detection_error())
    v = R.reading_values()
    rows = parsed.select(*R.MESSAGE_KEY, v["device_id"].alias("device_id"),
                         *[v[m].alias(m) for m in R.MEASURES], "raw", "error")
    keep = F.col("error").isNull() & R.abnormal(F.col("temperature"), F.col("smoke"), gate)
    return filter_computed(rows, keep).drop("error")


def rule_hits(spark: SparkSession, data_dir: str, rule: R.RiskRule = R.RiskRule()) -> DataFrame:
    """Only the fire risks of :func:`detect_fire_risk`, with the same columns.

    Other records and the text of unreadable ones are left behind before the shuffle
    that folds records landed twice.
    """
    results = R.classify_messages(messages(spark, data_dir), rule)
    hits = filter_computed(results, F.coalesce(F.col("is_fire_risk"), F.lit(False)))
    one = R.distinct_messages(hits.drop("error", "original_data"))
    nothing = F.lit(None).cast("string")
    return one.select(*[nothing.alias(c) if c in ("error", "original_data") else c for c in results.columns])


def abnormal_keys(spark: SparkSession, data_dir: str, gate: R.AbnormalGate = R.AbnormalGate()) -> DataFrame:
    """Keys of the records of :func:`abnormal_readings`, without moving their text."""
    return R.distinct_messages(_abnormal(spark, data_dir, gate).select(*R.MESSAGE_KEY))


def rule_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON text rule detection publishes for each message."""
    res = detect_fire_risk(spark, data_dir)
    return res.select(*R.MESSAGE_KEY, rule_message().alias("message"))


def rules_over_stored_readings(spark: SparkSession, data_dir: str, rule: R.RiskRule = R.RiskRule(),
                               gate: R.AbnormalGate = R.AbnormalGate()) -> DataFrame:
    """Re-apply the rule and the gate to every stored reading (a map-only job)."""
    rows = read_table(spark, data_dir, "sensor_rows")
    t, h, s = F.col("temperature"), F.col("humidity"), F.col("smoke")
    risk = R.fire_risk(t, h, s, rule)
    return rows.select(
        "id", "device_id", "timestamp",
        risk.alias("is_fire_risk"),
        R.abnormal(t, s, gate).alias("is_abnormal"),
        R.alert_level(risk).alias("alert_level"),
    )


def device_risk_summary(spark: SparkSession, data_dir: str, gate: R.AbnormalGate = R.AbnormalGate()) -> DataFrame:
    """Per device: readings, fire risks, abnormal readings, top temperature, last arrival.

    Each message is reduced to a few narrow columns before the de-duplicating
    shuffle, and the per-device aggregate combines map-side, so a device holding a
    large share of readings does not concentrate raw text in one task.
    """
    msgs = messages(spark, data_dir, "broker_ts")
    res = R.classify_messages(msgs, keep=("broker_ts",))
    slim = filter_computed(res, F.col("error").isNull()).select(
        *R.MESSAGE_KEY, "device_id", "temperature", "is_fire_risk",
        R.abnormal(F.col("temperature"), F.col("smoke"), gate).alias("is_abnormal"),
        "broker_ts",
    )
    one = R.distinct_messages(slim)
    t = F.col("temperature")
    return one.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_fire_risk")).alias("fire_risks"),
        F.count_if(F.col("is_abnormal")).alias("abnormal"),
        F.max(F.when(~F.isnan(t), t)).alias("max_temperature"),
        F.max("broker_ts").alias("last_broker_ts"),
    )


def device_silence_report(spark: SparkSession, data_dir: str, silent_after_s: int = 600,
                          end=None) -> DataFrame:
    """How long each device has been silent at the end of the landed range.

    A device's last arrival is the newest broker time of its readable messages; the
    range ends at ``end``, by default the newest broker time of any landed message
    (one scalar aggregate). A device is 'silent' once ``silent_after_s`` seconds have
    passed without a readable message, which flags dead or disconnected sensors.
    Copies of a record are identical, so the maximum needs no de-duplication: one
    exchange on device_id, combined map-side. Columns: device_id, last_broker_ts,
    silent_s, status ('silent' or 'live').
    """
    msgs = messages(spark, data_dir, "broker_ts")
    if end is None:
        end = read_table(spark, data_dir, "sensor_messages").agg(F.max("broker_ts")).first()[0]
    parsed = R.with_parsed_message(msgs).withColumn("error", R.detection_error())
    rows = parsed.select(R.reading_values()["device_id"].alias("device_id"), "broker_ts", "error")
    readable = filter_computed(rows, F.col("error").isNull())
    last = readable.groupBy("device_id").agg(F.max("broker_ts").alias("last_broker_ts"))
    end_ts = F.lit(end).cast("timestamp")
    silent_s = (F.unix_micros(end_ts) - F.unix_micros(F.col("last_broker_ts"))) / F.lit(1e6)
    return last.select(
        "device_id", "last_broker_ts", silent_s.alias("silent_s"),
        F.when(silent_s >= silent_after_s, F.lit("silent")).when(silent_s.isNotNull(), F.lit("live")).alias("status"),
    )


def reading_cadence_gaps(spark: SparkSession, data_dir: str, factor: float = 3.0,
                         accuracy: int = 10_000) -> DataFrame:
    """Gaps in each device's stream of readable messages, against its usual cadence.

    A device's gaps are the times between consecutive arrivals (broker time, then
    record key) of its distinct readable messages; its usual gap is their median, from
    a bounded-memory sketch (relative rank error about 1 / ``accuracy``). Every gap
    longer than ``factor`` times the usual one is returned, which tells a flaky sensor
    (many long gaps) from a dead one (see ``device_silence_report``).

    Readings are ordered within (device, hour of arrival) buckets, so a device holding
    a large share of the readings is spread over many window partitions; each bucket's
    first reading takes its predecessor from the device's previous non-empty bucket,
    found by a window over one summary row per bucket. Columns: device_id, gap_start,
    gap_end, gap_s, usual_gap_s.
    """
    msgs = messages(spark, data_dir, "broker_ts")
    parsed = R.with_parsed_message(msgs).withColumn("error", R.detection_error())
    rows = parsed.select(*R.MESSAGE_KEY, R.reading_values()["device_id"].alias("device_id"), "broker_ts", "error")
    readable = R.distinct_messages(filter_computed(rows, F.col("error").isNull()).drop("error"))
    bucketed = readable.withColumn("bucket", F.date_trunc("hour", "broker_ts"))
    in_bucket = Window.partitionBy("device_id", "bucket").orderBy("broker_ts", *R.MESSAGE_KEY)
    whole_bucket = Window.partitionBy("device_id", "bucket")
    chained = bucketed.withColumns({"prev_ts": F.lag("broker_ts").over(in_bucket),
                                    "bucket_last": F.max("broker_ts").over(whole_bucket)})
    # A bucket's first reading (the one without a predecessor in it) stands for the
    # bucket, so the summary comes from the same windowed rows, parsed once.
    ends = chained.filter(F.col("prev_ts").isNull()).select("device_id", "bucket", F.col("bucket_last").alias("last_ts"))
    by_bucket = Window.partitionBy("device_id").orderBy("bucket")
    carried = ends.select(F.col("device_id").alias("c_device"), F.col("bucket").alias("c_bucket"),
                          F.lag("last_ts").over(by_bucket).alias("carry_ts"))
    linked = chained.join(
        carried, F.col("device_id").eqNullSafe(F.col("c_device")) & (F.col("bucket") == F.col("c_bucket")), "left")
    prev = F.coalesce(F.col("prev_ts"), F.col("carry_ts"))
    gaps = linked.select("device_id", prev.alias("gap_start"), F.col("broker_ts").alias("gap_end"),
                         (F.unix_micros(F.col("broker_ts")) - F.unix_micros(prev)).alias("gap_us"))
    gaps = gaps.filter(F.col("gap_us").isNotNull())
    usual = gaps.groupBy(F.col("device_id").alias("u_device")).agg(
        F.percentile_approx("gap_us", 0.5, accuracy).alias("usual_us"))
    joined = gaps.join(usual, F.col("device_id").eqNullSafe(F.col("u_device")), "inner")
    long_gaps = joined.filter(F.col("gap_us") > F.col("usual_us") * F.lit(factor))
    return long_gaps.select("device_id", "gap_start", "gap_end", (F.col("gap_us") / F.lit(1e6)).alias("gap_s"),
                            (F.col("usual_us") / F.lit(1e6)).alias("usual_gap_s"))


def detection_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, error records and fire risks per hour of broker time."""
    msgs = messages(spark, data_dir, "broker_ts")
    from emberflow.operators.summaries import detection_counts
    return detection_counts(R.distinct_messages(
        R.classify_messages(msgs, keep=("broker_ts",)).select(
            *R.MESSAGE_KEY, "broker_ts", "error", "is_fire_risk")))


def late_reading_lag(spark: SparkSession, data_dir: str, site_zone: str = "+08:00",
                     late_after_s: int = 3600) -> DataFrame:
    """How late readings arrive, per device and UTC day of arrival.

    The lag of a record is its broker time minus its reading time, which devices write
    in site wall clock (``site_zone``). Only records ingest would store with their own
    reading time count. Columns: device_id, day, readings, mean_lag_s, max_lag_s,
    late_readings (lag above ``late_after_s``).
    """
    from emberflow.operators import ingest as I

    msgs = messages(spark, data_dir, "broker_ts")
    v = I.validate_messages(msgs).select(*R.MESSAGE_KEY, "reason", "device_id", "broker_ts",
                                         "m_timestamp_present", F.col("timestamp").alias("reading_time"))
    timed = filter_computed(v, F.col("reason").isNull() & F.col("m_timestamp_present"))
    one = R.distinct_messages(timed.select(*R.MESSAGE_KEY, "device_id", "broker_ts", "reading_time"))
    reading_utc = F.convert_timezone(F.lit(site_zone), F.lit("UTC"), F.col("reading_time"))
    lag_s = (F.unix_micros(F.col("broker_ts")) - F.unix_micros(reading_utc.cast("timestamp"))) / F.lit(1e6)
    lagged = one.select("device_id", F.to_date("broker_ts").alias("day"), lag_s.alias("lag_s"))
    return lagged.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late_readings"),
    )


# Reference SQL (DuckDB) stating what jobs of this module return.
_RISK = (f"((temperature > 35 AND NOT {Q.nan('temperature')} AND humidity < 40 AND NOT {Q.nan('humidity')})"
         f" OR (smoke > 0.7 AND NOT {Q.nan('smoke')}))")

RULES_OVER_STORED_READINGS_SQL = f"""
SELECT id, device_id, "timestamp", {_RISK} AS is_fire_risk,
  (temperature > 60 AND NOT {Q.nan('temperature')}) OR (smoke > 0.8 AND NOT {Q.nan('smoke')}) AS is_abnormal,
  CASE WHEN {_RISK} THEN 'HIGH' ELSE 'NORMAL' END AS alert_level
FROM sensor_rows
"""
