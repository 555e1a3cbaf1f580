"""Runs of successive rows, found without ordering a whole key in one task.

Rows are first ordered within hours, which gives a few stretches for each key and hour; only those are then ordered by key and
joined where they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stretches(rows: DataFrame, keys: list[str], starts: Column) -> DataFrame:
    """Number the stretches (``stretch``) of each key and hour; ``starts`` may refer to ``before``, the row before in that hour."""
    in_hour = Window.partitionBy(*keys, "hour").orderBy("ts")
    rows = rows.withColumn("hour", F.date_trunc("hour", "ts"))
    rows = rows.withColumn("before", F.lag(F.struct(*rows.columns)).over(in_hour))
    first = F.when(F.col("before").isNull() | starts, 1).otherwise(0)
    return rows.withColumn("stretch", F.sum(first).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).drop("before")


def runs_by_gap(rows: DataFrame, key: str, gap_s: int, parts: list[str]) -> DataFrame:
    """Group rows (``key``, ``ts``, ``parts``) into runs without a gap above ``gap_s`` seconds.

    Returns a row for each run and distinct ``parts``: ``key``, ``started_at`` and ``ended_at`` of the run, ``parts`` and the number of ``rows``. A null
    key is one like any other.
    """
    gap = F.expr(f"interval {int(gap_s)} seconds")
    numbered = _stretches(rows.select(key, "ts", *parts), [key], F.col("ts") > F.col("before.ts") + gap)
    pieces = numbered.groupBy(key, "hour", "stretch", *parts).agg(
        F.count("*").alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    stretches = pieces.groupBy(key, "hour", "stretch").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    in_order = Window.partitionBy(key).orderBy("first_ts")
    previous = F.lag("last_ts").over(in_order)
    starts = F.when(previous.isNull() | (F.col("first_ts") > previous + gap), F.col("first_ts"))
    placed = stretches.withColumn("starts", starts).select(
        F.col(key).alias("_key"), F.col("hour").alias("_hour"), F.col("stretch").alias("_stretch"),
        F.last("starts", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("started_at"), "last_ts",
    )
    ends = placed.withColumn("ended_at", F.max("last_ts").over(Window.partitionBy("_key", "started_at"))).drop("last_ts")
    joined = pieces.join(
        ends, F.col(key).eqNullSafe(F.col("_key")) & (F.col("hour") == F.col("_hour")) & (F.col("stretch") == F.col("_stretch"))
    )
    return joined.groupBy(key, "started_at", "ended_at", *parts).agg(F.sum("rows").alias("rows"))


def runs_by_state(rows: DataFrame, keys: list[str], state: str) -> DataFrame:
    """Maximal runs of rows (``keys``, ``ts``, ``state``) with equal state, at most one row for each time.

    Returns ``keys``, ``state``, ``started_at``, ``ended_at`` (when the next run starts; null for the last one) and the number of ``rows``.
    """
    numbered = _stretches(rows.select(*keys, "ts", state), keys, ~F.col(state).eqNullSafe(F.col(f"before.{state}")))
    stretches = numbered.groupBy(*keys, "hour", "stretch", state).agg(F.count("*").alias("rows"), F.min("ts").alias("first_ts"))
    in_order = Window.partitionBy(*keys).orderBy("first_ts")
    position = F.row_number().over(in_order)
    before = F.lag(F.struct(state)).over(in_order)
    starts = F.when((position == 1) | ~F.col(state).eqNullSafe(before[state]), F.col("first_ts"))
    placed = stretches.withColumn("starts", starts).withColumn(
        "started_at", F.last("starts", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = placed.groupBy(*keys, state, "started_at").agg(F.sum("rows").alias("rows"))
    ended = F.lead("started_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    return runs.select(*keys, state, "started_at", ended.alias("ended_at"), "rows")
