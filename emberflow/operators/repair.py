"""Repairing sensor messages that ingest refused.

Many refused messages hold a good reading in a form that storage does not take: white space or a byte-order mark around the object, single
quotes, or a time in another notation. Only these forms are mended; damaged text, measures and device ids stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.timefmt import READING_TIME_FORMAT, SITE_OFFSET_MINUTES, parse_reading_time, site_time
from emberflow.operators.ingest import repair_legacy_line
from emberflow.operators.readings import with_parsed_message

# What may surround a message: spaces, tabs, line breaks and byte-order marks.
_MARGIN = " \t\r\n\ufeff"

# Date, time and zone of a time text; a fraction of a second may lie between the last two.
_OTHER_TIME = (
    "^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[T ]([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?:[.][0-9]+)?"
    "(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\\z"
)


def reading_time_of(text: Column) -> Column:
    """A time text without ``T`` and fraction, and in site wall clock if it names a zone; null for other texts."""
    day, clock, zone = (F.regexp_extract(text, _OTHER_TIME, i) for i in (1, 2, 3))
    plain = F.concat_ws(" ", day, clock)
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    east = F.when(zone == "Z", 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    moved = parse_reading_time(plain) + F.make_dt_interval(mins=F.lit(SITE_OFFSET_MINUTES) - east)
    at_site = F.when(F.year(moved).between(1, 9999), F.date_format(moved, READING_TIME_FORMAT))
    return F.when(text.rlike(_OTHER_TIME), F.when(zone == "", plain).otherwise(at_site))


def repair_messages(messages: DataFrame, raw: str = "raw", arrived: str = "broker_ts") -> DataFrame:
    """Add ``repaired``: the message text as a strict reader may take it.

    An absent timestamp becomes the time of arrival, an integer of at most ten digits counts as Unix seconds. The new timestamp is appended to the
    object, where it replaces the former one, as a repeated key keeps its last value. So all other text stays as it was sent. A null text stays null.
    """
    _, text = repair_legacy_line(F.trim(F.col(raw), F.lit(_MARGIN)))
    parsed = with_parsed_message(messages.withColumn("repaired", text), "repaired")
    sent, kind = F.col("m_timestamp_text"), F.col("m_timestamp_kind")
    whole = F.schema_of_variant("m_timestamp_value") == "BIGINT"
    seconds = F.timestamp_seconds(F.when(sent.rlike("^[0-9]{1,10}\\z"), sent).try_cast("bigint"))
    time = (
        F.when(~F.col("m_timestamp_present"), F.date_format(site_time(F.col(arrived)), READING_TIME_FORMAT))
        .when(whole, F.date_format(site_time(seconds), READING_TIME_FORMAT))
        .when(kind == "string", reading_time_of(sent))
    )
    timed = parsed.withColumn("m_new_time", F.when(F.col("m_kind") == "object", time))
    body = F.expr("substring(repaired, 1, length(repaired) - 1)")
    comma = F.when(body.rlike("^[{][ \t\r\n]*\\z"), "").otherwise(",")
    with_time = F.concat(body, comma, F.lit('"timestamp":"'), F.col("m_new_time"), F.lit('"}'))
    changed = F.col("m_new_time").isNotNull() & ~F.col("m_new_time").eqNullSafe(sent)
    return timed.select(*messages.columns, F.when(changed, with_time).otherwise(F.col("repaired")).alias("repaired"))
