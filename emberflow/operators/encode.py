"""JSON texts published on the results topics.

Each record is written with exactly the keys of its own shape. Nulls are written,
not dropped, and non-finite measures are written as the bare JSON extensions
``NaN``, ``Infinity`` and ``-Infinity`` that Python's ``json`` module reads and writes
(Spark's ``to_json`` would quote them as strings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}
_NON_FINITE = '"(temperature|humidity|smoke)":"(NaN|Infinity|-Infinity)"'


def _json(*fields: Column) -> Column:
    text = F.to_json(F.struct(*fields), _KEEP_NULLS)
    return F.regexp_replace(text, _NON_FINITE, '"$1":$2')


def error_message() -> Column:
    return F.to_json(F.struct(F.col("error"), F.col("original_data")), _KEEP_NULLS)


def _reading_fields() -> list[Column]:
    return [F.col(c) for c in ("timestamp", "device_id", "temperature", "humidity", "smoke")]


def rule_message() -> Column:
    """Message of a rule result or error record (columns of ``classify_messages``)."""
    result = _json(*_reading_fields(), F.col("is_fire_risk"), F.col("alert_level"))
    return F.when(F.col("error").isNotNull(), error_message()).otherwise(result)


def triage_message() -> Column:
    """Message of a triage model result, fallback or error record.

    Expects the columns of ``triage_readings``; ``model_prediction`` holds the
    reply's JSON text and is nested as a JSON value.
    """
    # The reply is appended as it is: only the reading's own measures are rewritten.
    reading = _json(*_reading_fields(), F.col("is_abnormal"))
    reply = F.to_json(F.struct(F.parse_json(F.col("model_prediction")).alias("model_prediction"),
                               F.col("alert_level")), _KEEP_NULLS)
    model = F.concat(F.regexp_replace(reading, "\\}$", ","), F.substring(reply, 2, 2**31 - 1))
    fallback = _json(*_reading_fields(), F.col("is_abnormal"), F.col("alert_level"),
                     F.col("model_failed"))
    return (
        F.when(F.col("error").isNotNull(), error_message())
        .when(F.col("model_failed"), fallback)
        .otherwise(model)
    )
