"""Sensor messages: parsing, the fire-risk rule and the abnormal gate.

A message is the text a device published: a JSON object with ``timestamp``,
``device_id``, ``temperature``, ``humidity`` and ``smoke``. Detection reads it
leniently (absent keys take defaults, measures may be numeric strings or booleans)
but turns anything it cannot read into an error record that keeps the original text.

Everything here is a column expression, so the same code serves batch and streaming
DataFrames and stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.jsontext import (
    field,
    float_of_value,
    json_kind_of_text,
    text_of_value,
    value_kind,
    with_exact_json,
)

# A landed record is identified by its topic partition and offset.
MESSAGE_KEY = ["topic_partition", "msg_offset"]

MEASURES = ("temperature", "humidity", "smoke")

# Error codes of records detection cannot read.
ERROR_INVALID_JSON = "invalid_json"
ERROR_NOT_OBJECT = "not_object"
ERROR_BAD_MEASURE = "bad_measure"


@dataclass(frozen=True)
class RiskRule:
    """Fire-risk rule: (temperature > t and humidity < h) or smoke > s, all strict."""

    temperature_limit: float = 35.0
    humidity_limit: float = 40.0
    smoke_limit: float = 0.7


@dataclass(frozen=True)
class AbnormalGate:
    """Readings worth a model call: temperature > t or smoke > s, humidity ignored."""

    temperature_limit: float = 60.0
    smoke_limit: float = 0.8


def above(value: Column, limit: float) -> Column:
    """Strict ``value > limit`` that is false for NaN (Spark orders NaN above all)."""
    return (value > F.lit(float(limit))) & ~F.isnan(value)


def below(value: Column, limit: float) -> Column:
    """Strict ``value < limit`` that is false for NaN."""
    return (value < F.lit(float(limit))) & ~F.isnan(value)


def fire_risk(temperature: Column, humidity: Column, smoke: Column, rule: RiskRule = RiskRule()) -> Column:
    return (
        above(temperature, rule.temperature_limit) & below(humidity, rule.humidity_limit)
    ) | above(smoke, rule.smoke_limit)


def abnormal(temperature: Column, smoke: Column, gate: AbnormalGate = AbnormalGate()) -> Column:
    return above(temperature, gate.temperature_limit) | above(smoke, gate.smoke_limit)


def alert_level(is_risk: Column) -> Column:
    return F.when(is_risk, F.lit("HIGH")).otherwise(F.lit("NORMAL"))


def by_record(messages: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed records, dealt round-robin over ``spread`` partitions before parsing.

    By default records are parsed where they lie. Set ``spread`` for a table that
    scans in too few partitions (few files with single row groups); it costs a shuffle of
    the raw text and leaves the result unchanged.
    """
    return messages.repartition(spread) if spread else messages


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per landed record.

    Copies of a record are byte-for-byte identical, so every column derived from a
    copy is identical too and a plain ``distinct()`` keeps exactly one row per
    (topic_partition, msg_offset). Unlike ``dropDuplicates`` on the key, it plans as
    a hash aggregate with map-side combining and no sort of wide rows; copies fold
    in each task before the shuffle, so a much-repeated record never lands whole on
    one task.
    """
    return rows.distinct()


def with_parsed_message(messages: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed view of ``raw`` as ``m_*`` columns.

    * ``m_kind``: JSON type of the whole text, null when it is not exactly one value;
    * ``m_<key>_present`` / ``m_<key>_kind`` for timestamp, device_id and measures;
    * ``m_timestamp_text`` / ``m_device_text``: the values as text (null for JSON null);
    * ``m_<measure>``: the converted double, null when present but unreadable.

    The variant column ``m_json`` is materialised once and shared by every field.
    """
    text = F.col(raw)
    df = with_exact_json(messages, raw, "m_json")
    v = F.col("m_json")
    df = df.withColumn("m_kind", json_kind_of_text(text, v))
    is_obj = F.col("m_kind") == "object"
    keys = {"timestamp": "timestamp", "device_id": "device", **{m: m for m in MEASURES}}
    # One projection extracts each member once; the next ones read the members.
    df = df.withColumns({f"m_{short}_value": F.when(is_obj, field(v, key)) for key, short in keys.items()})
    df = df.withColumns({f"m_{short}_kind": value_kind(F.col(f"m_{short}_value")) for short in keys.values()})
    cols = {}
    for short in keys.values():
        cols[f"m_{short}_present"] = F.col(f"m_{short}_value").isNotNull()
    for short in ("timestamp", "device"):
        cols[f"m_{short}_text"] = text_of_value(F.col(f"m_{short}_value"))
    for m in MEASURES:
        cols[f"m_{m}"] = float_of_value(F.col(f"m_{m}_value"), F.col(f"m_{m}_kind"))
    return df.withColumns(cols)


def measure_error(df_cols_prefix: str = "m_") -> Column:
    """True when a present measure is null or cannot be converted."""
    bad = F.lit(False)
    for m in MEASURES:
        bad = bad | (F.col(f"{df_cols_prefix}{m}_present") & F.col(f"{df_cols_prefix}{m}").isNull())
    return bad


def detection_error() -> Column:
    """Error code of a parsed message under detection rules, null when readable."""
    kind = F.col("m_kind")
    return (
        F.when(kind.isNull(), F.lit(ERROR_INVALID_JSON))
        .when(kind != "object", F.lit(ERROR_NOT_OBJECT))
        .when(measure_error(), F.lit(ERROR_BAD_MEASURE))
    )


def reading_values() -> dict[str, Column]:
    """Detection's view of a readable message: defaults for absent keys."""
    out = {
        "timestamp": F.when(F.col("m_timestamp_present"), F.col("m_timestamp_text")).otherwise(F.lit("")),
        "device_id": F.when(F.col("m_device_present"), F.col("m_device_text")).otherwise(F.lit("unknown")),
    }
    for m in MEASURES:
        out[m] = F.when(F.col(f"m_{m}_present"), F.col(f"m_{m}")).otherwise(F.lit(0.0))
    return out


RULE_RESULT_COLUMNS = [
    "topic_partition", "msg_offset", "timestamp", "device_id", "temperature", "humidity",
    "smoke", "is_fire_risk", "alert_level", "error", "original_data",
]


def classify_messages(messages: DataFrame, rule: RiskRule = RiskRule(), raw: str = "raw",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Rule detection: exactly one result or error record per input row.

    A result carries the reading, ``is_fire_risk`` and ``alert_level`` ('HIGH' or
    'NORMAL'); an error record carries only ``error`` and ``original_data``.
    ``keep`` names extra input columns to carry along.
    """
    parsed = with_parsed_message(messages, raw).withColumn("error", detection_error())
    ok = F.col("error").isNull()
    vals = reading_values()
    risk = fire_risk(vals["temperature"], vals["humidity"], vals["smoke"], rule)
    cols = [
        F.col("topic_partition"), F.col("msg_offset"),
        *[F.when(ok, vals[c]).alias(c) for c in ("timestamp", "device_id", *MEASURES)],
        F.when(ok, risk).alias("is_fire_risk"),
        F.when(ok, alert_level(risk)).alias("alert_level"),
        F.col("error"),
        F.when(~ok, F.col(raw)).alias("original_data"),
    ]
    return parsed.select(*cols, *[F.col(k) for k in keep])
