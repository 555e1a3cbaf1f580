"""Ingest: validate sensor messages before they enter the readings table.

Storage is stricter than detection. A message is stored only when its text is one
JSON object whose timestamp (if present) is a reading time, whose measures (if
present) convert to numbers, and whose device id (if present) is not null and fits
the 20-character column. Everything else is quarantined with the first reason
that applies, in this order:

``invalid_json``, ``not_object``, ``bad_timestamp``, ``bad_measure``,
``null_device``, ``long_device``.

Stored rows get a deterministic id derived from the record's position in the topic,
so a replay or a restarted stream assigns the same id and never stores a record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.jsontext import with_exact_json
from emberflow.functions.timefmt import READING_TIME_FORMAT, reading_time_fields, site_now, time_from_fields
from emberflow.operators.fence import filter_computed
from emberflow.operators.readings import MEASURES, MESSAGE_KEY, measure_error, with_parsed_message

DEVICE_ID_MAX_CHARS = 20

# Row ids pack (topic_partition, msg_offset) into 64 bits: 23 bits of partition,
# 40 bits of offset.
OFFSET_BITS = 40
PARTITION_LIMIT = 1 << 23

REJECT_REASONS = (
    "invalid_json", "not_object", "bad_timestamp", "bad_measure", "null_device", "long_device",
)


def row_id(topic_partition: Column, msg_offset: Column) -> Column:
    """Unique, replay-stable id of a stored record.

    Fails the job rather than colliding if a partition or offset leaves the packed range.
    """
    in_range = (
        (topic_partition >= 0) & (topic_partition < PARTITION_LIMIT)
        & (msg_offset >= 0) & (msg_offset < F.lit(1 << OFFSET_BITS))
    )
    packed = F.shiftleft(topic_partition.cast("bigint"), OFFSET_BITS) + msg_offset
    return F.when(in_range, packed).otherwise(
        F.raise_error(F.lit("topic position outside the row-id range")).cast("bigint"))


def position_of(row_id: str) -> tuple[Column, Column]:
    """The topic position (``topic_partition``, ``msg_offset``) whose ``row_id`` is the value of a column."""
    value = F.col(row_id)
    return (
        F.shiftright(value, OFFSET_BITS).cast("int").alias("topic_partition"),
        value.bitwiseAND(F.lit((1 << OFFSET_BITS) - 1)).alias("msg_offset"),
    )


def stored_device_id() -> Column:
    return F.when(F.col("m_device_present"), F.col("m_device_text")).otherwise(F.lit("unknown"))


def reject_reason() -> Column:
    """First reason ingest refuses a parsed message, null when it is stored."""
    kind = F.col("m_kind")
    ts_present = F.col("m_timestamp_present")
    ts_ok = (F.col("m_timestamp_kind") == "string") & F.col("m_reading_time").isNotNull()
    device = stored_device_id()
    return (
        F.when(kind.isNull(), F.lit("invalid_json"))
        .when(kind != "object", F.lit("not_object"))
        .when(ts_present & ~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))
        .when(measure_error(), F.lit("bad_measure"))
        .when(F.col("m_device_present") & (F.col("m_device_kind") == "null"), F.lit("null_device"))
        .when(F.length(device) > DEVICE_ID_MAX_CHARS, F.lit("long_device"))
    )


def validate_messages(messages: DataFrame, now: Column | None = None, raw: str = "raw") -> DataFrame:
    """Add ``reason`` (null when stored) and the typed row columns of the readings table.

    ``now`` fills the timestamp of messages that lack one; by default the current
    wall clock of the site.
    """
    now = site_now() if now is None else now
    parsed = with_parsed_message(messages, raw).withColumn(
        "m_time_fields", reading_time_fields(F.col("m_timestamp_text")))
    parsed = parsed.withColumn("m_reading_time", time_from_fields(F.col("m_time_fields")))
    ts = F.when(F.col("m_timestamp_present"), F.col("m_reading_time")).otherwise(now)
    cols = {
        "reason": reject_reason(),
        "id": row_id(F.col("topic_partition"), F.col("msg_offset")),
        "device_id": stored_device_id(),
        "timestamp": ts.cast("timestamp_ntz"),
    }
    for m in MEASURES:
        cols[m] = F.when(F.col(f"m_{m}_present"), F.col(f"m_{m}")).otherwise(F.lit(0.0))
    return parsed.withColumns(cols)


STORED_COLUMNS = [*MESSAGE_KEY, "id", "device_id", "timestamp", *MEASURES]


def stored_rows(validated: DataFrame) -> DataFrame:
    """Rows of the readings table (only messages with no reject reason)."""
    ok = filter_computed(validated.select(*STORED_COLUMNS, "reason"), F.col("reason").isNull())
    return ok.select(*STORED_COLUMNS)


def rejected_messages(validated: DataFrame, raw: str = "raw") -> DataFrame:
    rows = validated.select(*MESSAGE_KEY, "reason", F.col(raw).alias("raw"))
    return filter_computed(rows, F.col("reason").isNotNull())


def repair_legacy_line(line: Column) -> tuple[Column, Column]:
    """Old dumps wrote Python dict reprs. A line that starts with ``{'`` and ends
    with ``'}`` has every single quote turned into a double quote; others are kept.
    Returns (repaired flag, text to parse)."""
    repaired = line.startswith("{'") & line.endswith("'}")
    text = F.when(repaired, F.translate(line, "'", '"')).otherwise(line)
    return repaired, text


def parse_legacy_dump(lines: DataFrame) -> DataFrame:
    repaired, text = repair_legacy_line(F.col("line"))
    fixed = lines.select("line_no", repaired.alias("repaired"), text.alias("text"))
    parsed = with_exact_json(fixed, "text", "v")
    return parsed.select("line_no", "repaired", F.to_json(F.col("v")).alias("parsed"))


def stamp_envelope(payloads: DataFrame) -> DataFrame:
    """Wrap each payload object in the message envelope.

    The envelope adds ``timestamp`` (emission wall clock, ``yyyy-MM-dd HH:mm:ss``)
    and ``device_id`` (``device_`` plus the device number padded to three digits)
    unless the payload has its own key of that name, which wins. Payloads that are
    not exactly one JSON object are skipped.
    """
    is_object = F.substring(F.ltrim(F.col("payload"), F.lit(" \t\r\n")), 1, 1) == "{"
    parsed = with_exact_json(payloads, "payload", "p_json")
    df = filter_computed(parsed, F.col("p_json").isNotNull() & is_object)
    v = F.col("p_json")
    body = F.to_json(v)
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    ts_part = F.when(
        F.variant_get(v, "$.timestamp", "variant").isNull(),
        F.concat(F.lit('"timestamp":"'), F.date_format(F.col("emitted_at"), READING_TIME_FORMAT), F.lit('"')),
    )
    dev_part = F.when(
        F.variant_get(v, "$.device_id", "variant").isNull(),
        F.concat(F.lit('"device_id":"'), F.format_string("device_%03d", F.col("device_no")), F.lit('"')),
    )
    body_part = F.when(F.length(inner) > 0, inner)
    message = F.concat(F.lit("{"), F.concat_ws(",", ts_part, dev_part, body_part), F.lit("}"))
    return df.select("payload_id", message.alias("message"))
