"""Where a sensor or camera was mounted at a given time, from the log of placements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _week(ts: Column) -> Column:
    """Number of the seven UTC days that a time lies in."""
    return F.floor(F.unix_date(F.to_date(ts)) / 7)


def placements_by_week(placements: DataFrame, until: Column) -> DataFrame:
    """``asset``, ``week`` and ``moves``: the placements in force at some time of that week, up to ``until``."""
    in_order = Window.partitionBy("asset").orderBy("placed_at", "placement_id")
    stints = placements.select(
        "asset", "placed_at", "placement_id", "location", F.lead("placed_at").over(in_order).alias("next_at"), until.alias("until")
    ).filter("placed_at <= until")
    last = F.least(F.coalesce("next_at", "until"), "until")
    weeks = stints.withColumn("week", F.explode(F.sequence(_week(F.col("placed_at")), _week(last))))
    return weeks.groupBy("asset", "week").agg(F.collect_list(F.struct("placed_at", "placement_id", "location")).alias("moves"))


def with_location(rows: DataFrame, placements: DataFrame, until: Column, asset: str = "asset", ts: str = "ts") -> DataFrame:
    """Add ``placed`` (whether a placement was in force) and its ``location`` to each row.

    The placement in force is the latest one of the same asset not after the row's time, the one with the greatest id on a tie; its location is
    null where the asset had been taken down. ``until`` is a time that no row exceeds. Rows meet the few placements of their asset and week, so a busy
    asset is spread over as many keys as it has weeks, and Spark can split the join.
    """
    by_week = placements_by_week(placements, until).select(F.col("asset").alias("_asset"), F.col("week").alias("_week"), "moves")
    # Spark takes this side for as small as the log, however many weeks it covers, and would broadcast it through the driver.
    joined = rows.join(by_week.hint("merge"), (F.col(asset) == F.col("_asset")) & (_week(F.col(ts)) == F.col("_week")), "left")
    # Structs compare field by field: time, then id.
    current = F.array_max(F.filter("moves", lambda m: m["placed_at"] <= F.col(ts)))
    return joined.withColumn("_current", current).select(
        *rows.columns, F.col("_current").isNotNull().alias("placed"), F.col("_current.location").alias("location")
    )
