"""Rule detection against the plain-Python restatement, plus the edge-case table."""

import json

from pyspark.sql import functions as F

from emberflow.operators import readings as R
from emberflow.plans import detection
from emberflow.session import configure_session
from tests import bruteforce as B
from tests.helpers import by_key, read_rows, same


def test_detect_matches_bruteforce(spark, data_dir):
    rows = read_rows(data_dir, "sensor_messages")
    exp = B.detect(rows)
    got = by_key([r.asDict() for r in detection.detect_fire_risk(spark, data_dir).collect()],
                 "topic_partition", "msg_offset")
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        for c, v in e.items():
            if c == "error":
                assert (g[c] is None) == (v is None), (k, g)
            else:
                assert same(g[c], v), (k, c, g[c], v)


def test_one_output_per_distinct_record(spark, data_dir):
    out = detection.detect_fire_risk(spark, data_dir)
    n_distinct = spark.read.parquet(f"{data_dir}/sensor_messages.parquet").select(*R.MESSAGE_KEY).distinct().count()
    assert out.count() == n_distinct == out.select(*R.MESSAGE_KEY).distinct().count()


def test_dead_letters_are_the_error_records(spark, data_dir):
    dead = {(r.topic_partition, r.msg_offset) for r in detection.dead_letter_messages(spark, data_dir).collect()}
    errs = {(r.topic_partition, r.msg_offset) for r in
            detection.detect_fire_risk(spark, data_dir).filter(F.col("error").isNotNull()).collect()}
    assert dead == errs


def test_abnormal_readings_match_gate(spark, data_dir):
    rows = B.distinct(read_rows(data_dir, "sensor_messages"))
    exp = set()
    for r in rows:
        rd, err = B.parse_reading(r["raw"])
        if not err and B.is_abnormal(rd):
            exp.add((r["topic_partition"], r["msg_offset"]))
    got = {(r.topic_partition, r.msg_offset) for r in detection.abnormal_readings(spark, data_dir).collect()}
    assert got == exp


def test_rule_messages_hold_only_their_shape(spark, small_dir):
    res = {(r.topic_partition, r.msg_offset): r for r in detection.detect_fire_risk(spark, small_dir).collect()}
    for r in detection.rule_result_messages(spark, small_dir).collect():
        msg = json.loads(r.message)
        src = res[(r.topic_partition, r.msg_offset)]
        if src.error is not None:
            assert set(msg) == {"error", "original_data"}
        else:
            assert set(msg) == {"timestamp", "device_id", "temperature", "humidity", "smoke",
                                "is_fire_risk", "alert_level"}
            assert same(msg["smoke"], src.smoke)


# Edge cases (texts made up for the test): rule outcome, gate outcome, ingest outcome.
EDGE_CASES = [
    ('{"temperature":35.0,"humidity":39,"smoke":0.7}', "NORMAL", False, True),
    ('{"temperature":35.01,"humidity":39.99}', "HIGH", False, True),
    ('{"temperature":60,"humidity":40}', "NORMAL", False, True),
    ('{"temperature":60.01,"humidity":50}', "NORMAL", True, True),
    ('{"smoke":0.701}', "HIGH", False, True),
    ('{"smoke":0.8}', "HIGH", False, True),
    ('{"smoke":0.801}', "HIGH", True, True),
    ('{"temperature":36}', "HIGH", False, True),
    ("{}", "NORMAL", False, True),
    ('{"temperature":"36.5","humidity":"10"}', "HIGH", False, True),
    ('{"smoke":true}', "HIGH", True, True),
    ('{"smoke":"NaN"}', "NORMAL", False, True),
    ('{"smoke":0.9,"smoke":0.1}', "NORMAL", False, True),
    ('{"smoke":null}', None, None, False),
    ('{"smoke":"abc"}', None, None, False),
    ("[1]", None, None, False),
    ('{"smoke":', None, None, False),
    ('{"device_id":null}', "NORMAL", False, False),
    ('{"device_id":"abcdefghijklmnopqrstu"}', "NORMAL", False, False),
    ('{"timestamp":"2025-4-1 0:5:4"}', "NORMAL", False, True),
    ('{"timestamp":"2025-04-21T00:45:54"}', "NORMAL", False, False),
]


def test_edge_cases(spark):
    from emberflow.operators import ingest as I
    configure_session(spark)
    msgs = spark.createDataFrame([(0, i, c[0]) for i, c in enumerate(EDGE_CASES)],
                                 "topic_partition int, msg_offset bigint, raw string")
    rules = {r.msg_offset: r for r in R.classify_messages(msgs).collect()}
    stored = {r.msg_offset for r in I.stored_rows(I.validate_messages(msgs)).collect()}
    for i, (raw, level, gated, ok) in enumerate(EDGE_CASES):
        r = rules[i]
        assert r.alert_level == level, raw
        if gated is not None:
            assert bool(B.is_abnormal(dict(temperature=r.temperature, smoke=r.smoke))) == gated, raw
        assert (i in stored) == ok, raw


def test_stored_readings_rules(spark, small_dir):
    got = {r.id: r for r in detection.rules_over_stored_readings(spark, small_dir).collect()}
    for row in read_rows(small_dir, "sensor_rows"):
        g = got[row["id"]]
        assert g.is_fire_risk == B.is_risk(row)
        assert g.is_abnormal == B.is_abnormal(row)
        assert g.alert_level == ("HIGH" if g.is_fire_risk else "NORMAL")


def test_device_summary(spark, data_dir):
    rows = B.distinct(read_rows(data_dir, "sensor_messages"))
    exp = {}
    for r in rows:
        rd, err = B.parse_reading(r["raw"])
        if err:
            continue
        e = exp.setdefault(rd["device_id"], [0, 0, 0, None, None])
        e[0] += 1
        e[1] += B.is_risk(rd)
        e[2] += B.is_abnormal(rd)
        t = rd["temperature"]
        if t == t:
            e[3] = t if e[3] is None else max(e[3], t)
        e[4] = r["broker_ts"] if e[4] is None else max(e[4], r["broker_ts"])
    got = {r.device_id: r for r in detection.device_risk_summary(spark, data_dir).collect()}
    assert set(got) == set(exp)
    for dev, e in exp.items():
        g = got[dev]
        assert [g.readings, g.fire_risks, g.abnormal, g.max_temperature] == e[:4]
        # PySpark returns local naive times; compare instants.
        assert g.last_broker_ts.timestamp() == e[4].timestamp()


def test_detection_counts(spark, data_dir):
    det = B.detect(read_rows(data_dir, "sensor_messages"))
    got = detection.detection_counts_per_window(spark, data_dir).agg(
        F.sum("events"), F.sum("errors"), F.sum("fire_risks")).first()
    assert got[0] == len(det)
    assert got[1] == sum(1 for e in det.values() if e["error"])
    assert got[2] == sum(1 for e in det.values() if e["is_fire_risk"])


def test_messages_write_non_finite_measures_bare(spark):
    from emberflow.operators.encode import rule_message
    configure_session(spark)
    # Made-up messages with non-finite and null values.
    texts = ['{"smoke":"NaN","temperature":"inf","humidity":"-Infinity","device_id":null}', '{"smoke":1}']
    msgs = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                                 "topic_partition int, msg_offset bigint, raw string")
    out = {r.msg_offset: r.m for r in R.classify_messages(msgs).select("msg_offset", rule_message().alias("m")).collect()}
    first = json.loads(out[0])
    assert first["smoke"] != first["smoke"] and first["temperature"] == float("inf")
    assert first["humidity"] == float("-inf") and first["device_id"] is None and first["timestamp"] == ""
    assert "NaN" in out[0] and '"NaN"' not in out[0]
    assert json.loads(out[1])["is_fire_risk"] is True


def test_detection_counts_per_hour(spark, data_dir):
    import datetime
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        hour = r["broker_ts"].astimezone(datetime.timezone.utc).replace(minute=0, second=0, microsecond=0)
        rd, err = B.parse_reading(r["raw"])
        e = exp.setdefault(hour.timestamp(), [0, 0, 0])
        e[0] += 1
        e[1] += 1 if err else 0
        e[2] += 1 if not err and B.is_risk(rd) else 0
    got = {g.window_start.timestamp(): [g.events, g.errors, g.fire_risks]
           for g in detection.detection_counts_per_window(spark, data_dir).collect()}
    assert got == exp
