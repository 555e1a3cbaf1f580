"""Monitoring queries over scraped metric samples.

Samples are rows ``(metric, labels, ts, value)`` where ``labels`` is an array of
``(name, value)`` pairs in no fixed order. A *series* is the metric name plus its
labels with non-empty values, written ``metric{k="v",...}`` with labels sorted by
name. Identical rows count once; when a series has several values at one instant
the largest counts (Spark orders NaN above every number). NaN marks a stale sample.

Range evaluation never gathers a whole series in one task. Each sample is exploded
to the handful of grid steps whose lookback window contains it (lookback / step of
them), and a hash aggregate per (series, step) keeps the newest sample; partial
aggregation combines map-side. A series holding a large share of all samples is
spread over as many groups as it has steps.

Counter rates need the previous sample of each sample. Samples are bucketed by hour
per series; samples in the last lookback of an hour are also copied into the next
hour, so a lag within (series, hour) sees every predecessor that can share a window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


@dataclass(frozen=True)
class StepGrid:
    """Evaluation steps ``start + k * step`` up to ``end``, with a lookback window."""

    start: datetime = datetime(2023, 12, 31, 16, 0, 0, tzinfo=timezone.utc)
    end: datetime = datetime(2024, 1, 31, 16, 0, 0, tzinfo=timezone.utc)
    step_s: int = 60
    lookback_s: int = 300

    @property
    def start_us(self) -> int:
        return int(self.start.timestamp()) * MICROS + self.start.microsecond

    @property
    def steps(self) -> int:
        return int((self.end - self.start).total_seconds() // self.step_s) + 1


DEFAULT_GRID = StepGrid()


# -- series identity -------------------------------------------------------------

def present_labels(labels: Column) -> Column:
    """Labels with a non-empty value, sorted by name."""
    kept = F.filter(labels, lambda l: l["value"].isNotNull() & (l["value"] != ""))
    return F.array_sort(kept)


def labels_text(labels: Column) -> Column:
    """``{k="v",...}`` of the labels with non-empty values, sorted by name."""
    pairs = F.transform(present_labels(labels), lambda l: F.concat(l["name"], F.lit('="'), l["value"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def label_value(labels: Column, name: str) -> Column:
    """Value of label ``name`` (null when absent or empty)."""
    hit = F.filter(labels, lambda l: (l["name"] == name) & l["value"].isNotNull() & (l["value"] != ""))
    return F.try_element_at(hit, F.lit(1))["value"]


def with_series(samples: DataFrame) -> DataFrame:
    """Add ``labels_text`` and ``series`` (metric plus labels text)."""
    return samples.withColumn("labels_text", labels_text(F.col("labels"))).withColumn(
        "series", F.concat(F.col("metric"), F.col("labels_text")))


def render_legend(template: str, labels: Column) -> Column:
    """Fill a ``{{label}}`` template from a series' labels ('' for a missing label)."""
    parts: list[Column] = []
    rest = template
    while "{{" in rest and "}}" in rest.split("{{", 1)[1]:
        head, tail = rest.split("{{", 1)
        name, rest = tail.split("}}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(F.coalesce(label_value(labels, name.strip()), F.lit("")))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts) if parts else F.lit("")


# -- selection and reduction -------------------------------------------------------

def select_samples(samples: DataFrame, name: str, matchers: dict[str, str] | None = None) -> DataFrame:
    """Samples of metric ``name`` whose labels equal ``matchers`` ('' matches absence)."""
    cond = F.col("metric") == name
    for key, value in (matchers or {}).items():
        cond = cond & (F.coalesce(label_value(F.col("labels"), key), F.lit("")) == value)
    return samples.filter(cond)


def distinct_samples(samples: DataFrame, keys: list[str]) -> DataFrame:
    """One value per series key and instant: the largest."""
    return samples.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def last_values(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Newest non-NaN sample per series key (largest value on a tie)."""
    live = samples.filter(~F.isnan("value"))
    newest = live.groupBy(*keys).agg(F.max(F.struct("ts", "value")).alias("s"))
    return newest.select(*keys, F.col("s.ts").alias("ts"), F.col("s.value").alias("value"))


# -- range evaluation ----------------------------------------------------------------

def _floor_div(a: Column, b: int) -> Column:
    """Integer floor division (exact: the dividend is a multiple of ``b``)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def explode_to_steps(samples: DataFrame, grid: StepGrid = DEFAULT_GRID) -> DataFrame:
    """One row per (sample, step) whose window ``(step - lookback, step]`` holds it.

    Adds ``k``, the step index.
    """
    step_us = grid.step_s * MICROS
    lb_us = grid.lookback_s * MICROS
    rel = _micros(F.col("ts")) - F.lit(grid.start_us)
    k_lo = F.greatest(-_floor_div(-rel, step_us), F.lit(0)).cast("bigint")
    k_hi = F.least(_floor_div(rel + F.lit(lb_us - 1), step_us), F.lit(grid.steps - 1)).cast("bigint")
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))
    return samples.withColumn("k", F.explode(ks))


def newest_per_cell(samples: DataFrame, keys: list[str], grid: StepGrid = DEFAULT_GRID) -> DataFrame:
    """The newest sample of each key between two steps; older ones there can't be the newest at any step.

    This leaves a row per key and step before samples are copied to all the steps whose lookback holds them.
    """
    cell = -_floor_div(F.lit(grid.start_us) - _micros(F.col("ts")), grid.step_s * MICROS)
    newest = samples.groupBy(*keys, cell.alias("cell")).agg(F.max(F.struct("ts", "value")).alias("s"))
    return newest.select(*keys, "s.ts", "s.value")


def step_ts(grid: StepGrid = DEFAULT_GRID) -> Column:
    return F.timestamp_micros(F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_s * MICROS))


def values_at_steps(samples: DataFrame, keys: list[str], grid: StepGrid = DEFAULT_GRID) -> DataFrame:
    """Value of each series key at each step: its newest sample within the lookback,
    none when that sample is NaN. Columns: keys, step_ts, value."""
    exploded = explode_to_steps(newest_per_cell(samples, keys, grid), grid)
    newest = exploded.groupBy(*keys, "k").agg(F.max(F.struct("ts", "value")).alias("s"))
    live = newest.filter(~F.isnan(F.col("s.value")))
    return live.select(*keys, step_ts(grid).alias("step_ts"), F.col("s.value").alias("value"))


def pivot_at_steps(samples: DataFrame, keys: list[str], metrics: dict[str, str],
                   grid: StepGrid = DEFAULT_GRID) -> DataFrame:
    """Several metrics side by side per key and step.

    ``metrics`` maps metric name to output column. Rows where every column is empty
    are dropped.
    """
    exploded = explode_to_steps(newest_per_cell(samples, [*keys, "metric"], grid), grid)
    aggs = [F.max(F.when(F.col("metric") == m, F.struct("ts", "value"))).alias(out) for m, out in metrics.items()]
    grouped = exploded.groupBy(*keys, "k").agg(*aggs)
    vals = {out: F.when(~F.isnan(F.col(f"{out}.value")), F.col(f"{out}.value")) for out in metrics.values()}
    out = grouped.select(*keys, step_ts(grid).alias("step_ts"), *[c.alias(n) for n, c in vals.items()])
    any_value = F.lit(False)
    for n in metrics.values():
        any_value = any_value | F.col(n).isNotNull()
    return out.filter(any_value)


def pivot_last_values(samples: DataFrame, keys: list[str], metrics: dict[str, str]) -> DataFrame:
    """Newest non-NaN value of several metrics side by side per key."""
    live = samples.filter(~F.isnan("value"))
    aggs = [F.max(F.when(F.col("metric") == m, F.struct("ts", "value"))).alias(out) for m, out in metrics.items()]
    grouped = live.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col(f"{out}.value").alias(out) for out in metrics.values()])


# -- counters ------------------------------------------------------------------------

# Least length of the stretches in which samples are put in order.
BUCKET_S = 3600


def counter_increases(samples: DataFrame, keys: list[str], lookback_s: int) -> DataFrame:
    """Each non-NaN sample with its predecessor, ready for windowed rates.

    Columns: keys, ts, value, prev_ts, prev_value (null when the predecessor lies
    more than ``lookback_s`` before the stretch of time the sample falls in). Stretches last an
    hour, or as long as a longer lookback, so a predecessor lies at most one stretch before.
    """
    length = max(BUCKET_S, lookback_s)
    ts_s = F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(MICROS)
    bucket = F.floor(ts_s / length).cast("bigint")
    near_end = ts_s >= (bucket + 1) * length - lookback_s
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("carry"))
    carry = F.struct((bucket + 1).alias("bucket"), F.lit(True).alias("carry"))
    copies = F.when(near_end, F.array(home, carry)).otherwise(F.array(home))
    tagged = samples.select(*keys, "ts", "value").withColumn("b", F.explode(copies))
    tagged = tagged.select(*keys, "ts", "value", F.col("b.bucket").alias("bucket"), F.col("b.carry").alias("carry"))
    one = tagged.repartition(*keys, "bucket").groupBy(*keys, "bucket", "carry", "ts").agg(
        F.max("value").alias("value"))
    live = one.filter(~F.isnan("value"))
    w = Window.partitionBy(*keys, "bucket").orderBy("ts")
    paired = live.withColumns({"prev_ts": F.lag("ts").over(w), "prev_value": F.lag("value").over(w)})
    return paired.filter(~F.col("carry")).drop("carry", "bucket")


def rates_at_steps(samples: DataFrame, keys: list[str], grid: StepGrid = DEFAULT_GRID,
                   pivot: dict[str, str] | None = None) -> DataFrame:
    """Per-second counter increase over the lookback window at each step.

    Within ``(t - lookback, t]`` each consecutive pair adds ``v - prev`` or, when the
    counter fell (a reset), ``v``; the sum is divided by the seconds between the first
    and last sample there. Fewer than two samples give no rate. With ``pivot``
    (metric -> column), several metrics come out side by side per key.
    """
    pairs = counter_increases(samples, keys + (["metric"] if pivot else []), grid.lookback_s)
    inc = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    exploded = explode_to_steps(pairs.withColumn("inc", inc), grid)
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_s * MICROS)
    in_window = F.col("prev_ts").isNotNull() & (_micros(F.col("prev_ts")) > t_us - F.lit(grid.lookback_s * MICROS))
    ts_us = _micros(F.col("ts"))

    def window_stats(cond: Column | None, name: str) -> list[Column]:
        c = F.lit(True) if cond is None else cond
        return [
            F.min(F.when(c, ts_us)).alias(f"{name}_first"),
            F.max(F.when(c, ts_us)).alias(f"{name}_last"),
            F.count(F.when(c, F.lit(1))).alias(f"{name}_n"),
            F.sum(F.when(c & in_window, F.col("inc"))).alias(f"{name}_inc"),
        ]

    def rate(name: str) -> Column:
        span = (F.col(f"{name}_last") - F.col(f"{name}_first")) / F.lit(float(MICROS))
        return F.when(F.col(f"{name}_n") >= 2, F.col(f"{name}_inc") / span)

    if pivot is None:
        grouped = exploded.groupBy(*keys, "k").agg(*window_stats(None, "w"))
        out = grouped.select(*keys, step_ts(grid).alias("step_ts"), rate("w").alias("rate"))
        return out.filter(F.col("rate").isNotNull())
    aggs = []
    for m, name in pivot.items():
        aggs += window_stats(F.col("metric") == m, name)
    grouped = exploded.groupBy(*keys, "k").agg(*aggs)
    out = grouped.select(*keys, step_ts(grid).alias("step_ts"), *[rate(n).alias(n) for n in pivot.values()])
    any_rate = F.lit(False)
    for n in pivot.values():
        any_rate = any_rate | F.col(n).isNotNull()
    return out.filter(any_rate)


# -- presentation --------------------------------------------------------------------

# Threshold steps of the dashboard panels: (base colour, [(threshold, colour), ...]).
ERROR_REQUEST_STEPS = ("green", [(1.0, "red")])
CONNECTION_STEPS = ("green", [(10.0, "yellow"), (20.0, "orange"), (30.0, "red")])
CPU_STEPS = ("green", [(80.0, "red")])


def threshold_band(value: Column, steps=ERROR_REQUEST_STEPS) -> Column:
    """Colour of the highest step whose threshold is at or below ``value``."""
    base, levels = steps
    band = F.lit(base)
    for threshold, colour in sorted(levels):
        band = F.when(value >= F.lit(float(threshold)), F.lit(colour)).otherwise(band)
    return band
