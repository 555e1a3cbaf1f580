"""Clean readings by location: their hourly history, and sensors that read differently from their neighbours."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.operators.placements import with_location
from emberflow.operators.readings import MEASURES
from emberflow.session import checkpoint_root
from emberflow.sources.tables import read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = ["location_climate_history", "find_miscalibrated_sensors"]

SITE_ZONE = "+08:00"
CLEAN_SCHEMA = "device_id string, timestamp timestamp_ntz, temperature double, humidity double, smoke double, location string, day date, run bigint"
HISTORY_SCHEMA = "location string, hour timestamp_ntz, readings bigint, devices bigint, " + ", ".join(
    f"{m}_{s} double" for m in MEASURES for s in ("mean", "max")
) + ", day date, run bigint"


def clean_readings(rows: DataFrame, placements: DataFrame, site_zone: str = SITE_ZONE) -> DataFrame:
    """The reading stored last for each device and time, with the ``location`` of the device then (null if it was nowhere mounted)."""
    last = rows.groupBy("device_id", "timestamp").agg(F.max(F.struct("id", *MEASURES)).alias("last"))
    instant = F.convert_timezone(F.lit(site_zone), F.lit("UTC"), F.col("timestamp")).cast("timestamp")
    timed = last.select("device_id", "timestamp", *(f"last.{m}" for m in MEASURES), instant.alias("instant"))
    newest = rows.agg(F.convert_timezone(F.lit(site_zone), F.lit("UTC"), F.max("timestamp")).cast("timestamp")).scalar()
    return with_location(timed, placements, newest, asset="device_id", ts="instant").drop("instant", "placed")


def _finite(measure: str) -> Column:
    value = F.col(measure)
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def hourly_history(clean: DataFrame) -> DataFrame:
    """Readings, devices, means and maxima per location and clock hour of the site."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")
    return clean.groupBy("location", hour).agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices"),
        *(f(_finite(m)).alias(f"{m}_{name}") for m in MEASURES for name, f in (("mean", F.avg), ("max", F.max))),
    )


def current(table: DataFrame) -> DataFrame:
    """The rows of the latest run for each day."""
    latest = table.groupBy("day").agg(F.max("run").alias("run"))
    return table.join(latest, ["day", "run"], "left_semi").drop("day", "run")


def location_climate_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the clean readings and the hourly history under ``root`` up to date and return the history.

    Both are tables that are only added to: a run works out anew the calendar days that have rows stored since the last one (late readings
    too) and ``current`` picks the latest run of each day. Without ``root`` the history starts afresh in the checkpoint folder.
    """
    root = root or f"{checkpoint_root(spark)}/climate-{uuid.uuid4().hex}"
    for name, schema in (("readings", CLEAN_SCHEMA), ("history", HISTORY_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")
    rows = read_table(spark, data_dir, "sensor_rows").withColumn("day", F.to_date("timestamp"))
    run = rows.agg(F.max("id")).first()[0]
    done = spark.read.parquet(f"{root}/history").agg(F.max("run")).first()[0]
    if run is not None and run != done:
        if done is not None:
            rows = rows.join(rows.filter(F.col("id") > done).select("day").distinct(), "day", "left_semi")
        stamp = {"day": F.to_date("timestamp"), "run": F.lit(run)}
        clean = clean_readings(rows, read_table(spark, data_dir, "placements")).withColumns(stamp)
        clean.write.mode("append").parquet(f"{root}/readings")
        own = spark.read.parquet(f"{root}/readings").filter(F.col("run") == run).drop("run")
        # A run that stopped before its history was written has left the same readings before.
        hours = hourly_history(own.distinct()).withColumns({"day": F.to_date("hour"), "run": F.lit(run)})
        hours.write.mode("append").parquet(f"{root}/history")
    return current(spark.read.parquet(f"{root}/history"))


def find_miscalibrated_sensors(spark: SparkSession, data_dir: str, least_others: int = 2) -> DataFrame:
    """How much each sensor reads above or below others at the same location, per measure.

    A device's level is the median of its values at a location in an hour. Where at least ``least_others`` other devices have one, the level is compared with
    the median of theirs; ``deviation`` is the median of these differences and ``comparisons`` their number.
    """
    clean = clean_readings(read_table(spark, data_dir, "sensor_rows"), read_table(spark, data_dir, "placements"))
    values = clean.filter("location is not null").select(
        "device_id", "location", F.date_trunc("hour", "timestamp").alias("hour"),
        F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), _finite(m).alias("value")) for m in MEASURES))).alias("v"),
    ).select("device_id", "location", "hour", "v.*").filter("value is not null")
    place = ["location", "hour", "measure"]
    levels = values.groupBy(*place, "device_id").agg(F.median("value").alias("level"))
    there = Window.partitionBy(*place)
    ranked = levels.withColumns({
        "at": F.row_number().over(there.orderBy("level", "device_id")) - 1, "others": F.count("*").over(there) - 1,
    })

    def other(place_of_it: str) -> Column:
        """The level at a position among the others: one further for devices that rank before it."""
        at = F.expr(place_of_it)
        here, after = (F.max(F.when(F.col("at") == p, F.col("level"))).over(there) for p in (at, at + 1))
        return F.when(F.col("at") > at, here).otherwise(after)

    middle = (other("(others - 1) div 2") + other("others div 2")) / 2
    compared = ranked.withColumn("difference", F.col("level") - middle).filter(F.col("others") >= max(1, least_others))
    return compared.groupBy("device_id", "measure").agg(
        F.count("*").alias("comparisons"), F.round(F.median("difference"), 6).alias("deviation")
    )
