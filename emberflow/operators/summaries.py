"""Counts and rates derived from the messages and call logs themselves.

All are hash aggregations with map-side partial aggregation, so a hot key (one
partition, one device, one model) never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.functions.jsontext import is_empty_like, json_kind_of_text, with_exact_json


def stream_throughput(messages: DataFrame, window: str = "1 minute") -> DataFrame:
    """Records and UTF-8 bytes per tumbling window of broker time and partition.

    ``messages`` has ``broker_ts``, ``topic_partition`` and ``raw_bytes`` (the UTF-8
    length of the text, null for a null text).
    """
    seconds = _window_seconds(window)
    grouped = messages.groupBy(F.window("broker_ts", window).alias("w"), "topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("raw_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), "topic_partition", "records", "bytes",
        (F.col("records") / F.lit(float(seconds))).alias("records_per_s"),
        (F.col("bytes") / F.lit(float(seconds))).alias("bytes_per_s"),
    )


def detection_counts(results: DataFrame, window: str = "1 hour") -> DataFrame:
    """Events, error records and fire risks per tumbling window of broker time.

    ``results`` has ``broker_ts``, ``error`` and ``is_fire_risk`` per message.
    """
    grouped = results.groupBy(F.window("broker_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(F.coalesce(F.col("is_fire_risk"), F.lit(False))).alias("fire_risks"),
    )
    return grouped.select(F.col("w.start").alias("window_start"), "events", "errors", "fire_risks")


def inference_call_stats(calls: DataFrame) -> DataFrame:
    """Requests, successes, errors, timeouts and latency per model."""
    status = F.col("status")
    return calls.groupBy("model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 200).alias("successes"),
        F.count_if(status.isNotNull() & (status != 200)).alias("errors"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.sum("latency_us").cast("bigint").alias("latency_us_total"),
        F.avg("latency_us").alias("latency_us_avg"),
    )


def reply_shape(reply: F.Column, parsed: F.Column, kind: F.Column) -> F.Column:
    """'none', 'invalid', 'empty' or the JSON type of a recorded reply text, given its
    exact parse (see :func:`emberflow.functions.jsontext.with_exact_json`) and kind."""
    return (
        F.when(reply.isNull(), F.lit("none"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(is_empty_like(reply, parsed, kind), F.lit("empty"))
        .otherwise(kind)
    )


def reply_shape_counts(calls: DataFrame) -> DataFrame:
    """Calls per model, status and reply shape (a null status is its own group)."""
    parsed = with_exact_json(calls.select("model", "status", "reply"), "reply", "reply_json")
    kinded = parsed.withColumn("reply_kind", json_kind_of_text(F.col("reply"), F.col("reply_json")))
    shape = reply_shape(F.col("reply"), F.col("reply_json"), F.col("reply_kind"))
    shaped = kinded.select("model", "status", shape.alias("shape"))
    return shaped.groupBy("model", "status", "shape").agg(F.count(F.lit(1)).alias("calls"))


def _window_seconds(window: str) -> int:
    amount, unit = window.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale
