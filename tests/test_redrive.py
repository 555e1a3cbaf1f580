"""Refused messages: repaired, judged again, stored and forwarded once."""

import datetime as dt
import json
import re

from emberflow.plans import redrive
from emberflow.sources.topics import read_topic
from tests import bruteforce as B
from tests.helpers import read_rows, same

SITE = dt.timezone(dt.timedelta(hours=8))
COLUMNS = ("reason", "device_id", "timestamp", *B.MEASURES, "is_fire_risk")


def repaired_time(value, arrived):
    """The timestamp after repair; the value itself if there is nothing to mend."""
    if value is None:
        return None
    if value == "absent":
        return f"{arrived.astimezone(SITE):%Y-%m-%d %H:%M:%S}"
    if type(value) is int and 0 <= value < 10**10:
        return f"{dt.datetime.fromtimestamp(value, SITE):%Y-%m-%d %H:%M:%S}"
    found = isinstance(value, str) and re.fullmatch(r"(\d{4}-\d\d?-\d\d?)[T ](\d\d?:\d\d?:\d\d?)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?", value)
    if not found:
        return value
    day, clock, zone = found.groups()
    if not zone:
        return f"{day} {clock}"
    try:
        at = dt.datetime.strptime(f"{day} {clock} {zone}", "%Y-%m-%d %H:%M:%S %z")
    except ValueError:
        return value
    return f"{at.astimezone(SITE):%Y-%m-%d %H:%M:%S}"


def judged_again(raw, arrived):
    text = (raw or "").strip(" \t\r\n\ufeff")
    if text.startswith("{'") and text.endswith("'}"):
        text = text.replace("'", '"')
    try:
        message = B.loads_exact(text)
    except ValueError:
        message = None
    if isinstance(message, dict):
        message["timestamp"] = repaired_time(message.get("timestamp", "absent"), arrived)
        text = json.dumps(message)
    reason, row = B.ingest_reason(text)
    return dict.fromkeys(COLUMNS) | ({"reason": reason} if reason else row | {"is_fire_risk": B.is_risk(row)})


def assert_judged(row, expected):
    assert all(same(row[c], expected[c]) for c in COLUMNS), (row, expected)


def test_refused_messages_are_stored_and_forwarded_once(spark, data_dir, scratch_dir):
    root = f"{scratch_dir}/redrive-{data_dir.rsplit('/', 1)[-1]}"
    landed = {(r["topic_partition"], r["msg_offset"]): r for r in read_rows(data_dir, "sensor_messages")}
    expected = {k: judged_again(r["raw"], r["broker_ts"]) for k, r in landed.items() if B.ingest_reason(r["raw"])[0]}
    passed = {k for k, e in expected.items() if e["reason"] is None}
    assert passed and len(passed) < len(expected)
    for _ in range(2):
        got = redrive.redrive_rejected_messages(spark, data_dir, root).collect()
        assert len(got) == len(expected)
        for r in got:
            assert_judged(r, expected[r.topic_partition, r.msg_offset])
        stored = spark.read.parquet(f"{root}/readings").collect()
        assert sorted((r.topic_partition, r.msg_offset) for r in stored) == sorted(passed)
        rejects = spark.read.parquet(f"{root}/rejects").collect()
        assert sorted((r.topic_partition, r.msg_offset, r.reason) for r in rejects) == sorted(
            (*k, e["reason"]) for k, e in expected.items() if e["reason"])
        topic = read_topic(spark, f"{root}/flink-input").collect()
        assert sorted((r.topic_partition, r.msg_offset) for r in topic) == sorted(passed)
        risks = {(r.topic_partition, r.msg_offset) for r in topic if B.is_risk(B.parse_reading(r.raw)[0])}
        assert risks == {k for k in passed if expected[k]["is_fire_risk"]}


def test_forms_of_time(spark):
    # Messages made up for the test.
    times = [
        '"2024-01-31T23:30:00Z"', '"2024-2-3 4:5:6.789"', '"2024-01-01T00:00:00+08:00"', '"2024-01-01 00:00:00.5-03:30"', "1704067200", "17040672000",
        "-5", "1704067200.0", "1.7e9", "null", '""', '"2024-02-30T10:00:00"', '"2024-02-30T10:00:00Z"', '"2024-01-01T00:00:60Z"', '"2024-01-01T00:00:00z"',
        '"2024-01-01 00:00:00\\n"', '"2024-01-01  00:00:00Z"', "true", '{"timestamp": 1}', '"1704067200"',
    ]
    texts = [f'{{"timestamp": {t}, "smoke": 0.9}}' for t in times] + [
        "\ufeff{}", "\ufeff{ } \n", "{'smoke': '0.8'}", "{'smoke': 0.8}", ' \ufeff{"smoke": 1, "timestamp": 5, "timestamp": "2024-01-01T01:02:03"}\t', "", "\ufeff", None,
        "[1]", '\ufeff{"note": "\u00e9\U0001f525}"}',
    ]
    arrived = dt.datetime(2024, 5, 6, 16, 7, 8, 900_000, dt.UTC)
    rows = spark.createDataFrame([(0, i, arrived, t) for i, t in enumerate(texts)], "topic_partition int, msg_offset long, broker_ts timestamp, raw string")
    got = {r.msg_offset: r for r in redrive.judge_repaired(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert_judged(got[i], judged_again(text, arrived))
    assert got[0].timestamp == dt.datetime(2024, 2, 1, 7, 30)
    assert got[len(times)].repaired == '{"timestamp":"2024-05-07 00:07:08"}'
