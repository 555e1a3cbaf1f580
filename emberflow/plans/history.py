"""The stored history of readings: loading old dumps into it, and how consistent it is."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import ingest as I
from emberflow.operators.readings import MEASURES
from emberflow.session import checkpoint_root
from emberflow.sources.tables import append_missing, materialize, read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = ["load_legacy_readings", "stored_reading_conflicts"]

READING = ["device_id", "timestamp", *MEASURES]
STORED_SCHEMA = "id bigint, device_id string, timestamp timestamp_ntz, temperature double, humidity double, smoke double"


def legacy_outcomes(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of each line of a dump, given the readings that are ``stored``.

    ``unreadable`` lines hold no JSON object even after repair; ``rejected`` ones have no timestamp or would not pass ingest; ``duplicate`` ones repeat a
    stored reading or that of a loaded line before them; the others are ``loaded``. Returns ``line_no``, ``outcome``, the
    converted reading of loaded and duplicate lines, and ``line``. NaN equals NaN and -0.0 equals 0.0, as Spark's joins and groups have it.
    """
    _, text = I.repair_legacy_line(F.col("line"))
    messages = lines.select("line_no", "line", text.alias("text"), F.lit(0).alias("topic_partition"), F.lit(0).alias("msg_offset"))
    valid = I.validate_messages(messages, raw="text")
    refused = F.when(F.col("reason").isin("invalid_json", "not_object"), "unreadable").when(
        F.col("reason").isNotNull() | ~F.col("m_timestamp_present"), "rejected"
    )
    parsed = materialize(valid.select("line_no", "line", refused.alias("refused"), *READING), "legacy-lines")
    readings = parsed.filter("refused is null")
    # Each distinct reading is looked up once, however often the dump repeats it.
    first = readings.groupBy(*READING).agg(F.min("line_no").alias("first_line"))
    known = first.join(stored.select(*READING), READING, "left_semi").withColumn("known", F.lit(True)).select(*READING, "known")
    looked_up = first.join(known, READING, "left")
    repeats = F.coalesce("known", F.lit(False)) | (F.col("line_no") > F.col("first_line"))
    good = readings.join(looked_up, READING).select(
        "line_no", F.when(repeats, "duplicate").otherwise("loaded").alias("outcome"), *READING, "line"
    )
    none = [F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in READING]
    return good.unionByName(parsed.filter("refused is not null").select("line_no", F.col("refused").alias("outcome"), *none, "line"))


def load_legacy_readings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load an old text dump into the readings table and report the outcome of every line.

    Stored history is ``sensor_rows`` together with the table at ``table_path``, to which loaded readings are appended under ids above all that exist
    there; refused lines are kept with their text in ``<table_path>-rejects``. By default both are new tables in the checkpoint folder. A
    repeated or resumed load finds what it has stored already and adds only the rest.
    """
    table_path = table_path or f"{checkpoint_root(spark)}/legacy-readings-{uuid.uuid4().hex}"
    spark.createDataFrame([], STORED_SCHEMA).write.mode("append").parquet(table_path)
    stored = read_table(spark, data_dir, "sensor_rows").select("id", *READING).unionByName(spark.read.parquet(table_path))
    lines = read_table(spark, data_dir, "legacy_dump").select("line_no", "line")
    outcomes = materialize(legacy_outcomes(lines, stored), "legacy-outcomes")
    refused = outcomes.filter(F.col("outcome").isin("unreadable", "rejected")).select("line_no", "outcome", "line")
    append_missing(refused, f"{table_path}-rejects", ["line_no", "line"])
    # Line numbers are unique, so they also number the new rows.
    last_id, first_line = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0], lines.agg(F.min("line_no")).first()[0]
    new_id = F.col("line_no") - F.lit(first_line) + F.lit(last_id + 1)
    outcomes.filter("outcome = 'loaded'").select(new_id.alias("id"), *READING).write.mode("append").parquet(table_path)
    return outcomes.drop("line")


def stored_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored twice and times with different readings, per device and calendar day.

    ``extra_copies`` counts rows beyond the first of each reading, ``conflicting_times`` the times with several distinct readings and
    ``conflicting_readings`` those readings. Rows are counted before each shuffle, so a busy device is no burden.
    """
    copies = read_table(spark, data_dir, "sensor_rows").groupBy(*READING).agg(F.count("*").alias("rows"))
    times = copies.groupBy("device_id", "timestamp").agg(F.sum("rows").alias("rows"), F.count("*").alias("readings"))
    several = F.col("readings") > 1
    return times.groupBy("device_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("rows").alias("readings"), F.sum(F.col("rows") - F.col("readings")).alias("extra_copies"),
        F.count_if(several).alias("conflicting_times"),
        F.sum(F.when(several, F.col("readings")).otherwise(0)).alias("conflicting_readings"),
    )


# Reference SQL (DuckDB) stating what jobs of this module return.
STORED_READING_CONFLICTS_SQL = """
WITH rows AS (
  SELECT device_id, "timestamp", hash(CASE WHEN lower(CAST(temperature AS VARCHAR)) = 'nan' THEN 'nan'
         ELSE CAST(temperature + 0.0 AS VARCHAR) END, humidity + 0.0, smoke + 0.0) AS reading
  FROM sensor_rows
), times AS (
  SELECT device_id, "timestamp", count(*) AS n, count(DISTINCT reading) AS readings FROM rows GROUP BY ALL
)
SELECT device_id, CAST("timestamp" AS DATE) AS day, sum(n) AS readings, sum(n - readings) AS extra_copies,
       count(*) FILTER (WHERE readings > 1) AS conflicting_times,
       coalesce(sum(readings) FILTER (WHERE readings > 1), 0) AS conflicting_readings
FROM times GROUP BY ALL
"""
