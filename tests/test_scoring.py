"""Triage, confirmation, the alert chain and replays of recorded calls."""

import datetime
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from emberflow.operators import scoring as S
from emberflow.plans import scoring
from tests import bruteforce as B
from tests.helpers import read_rows


def _confirmation(reply):
    """(confirmed, level) of a confirmation reply."""
    if reply is None:
        return False, None
    v = json.loads(reply)
    if isinstance(v, dict) and v and v.get("confirmed_risk"):
        return True, v.get("risk_level", "HIGH")
    return False, None


def _confirmed(reply):
    return _confirmation(reply)[1]


def test_triage_matches_bruteforce(spark, data_dir):
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        k = (r["topic_partition"], r["msg_offset"])
        rd, err = B.parse_reading(r["raw"])
        if err:
            exp[k] = ("error", None, None)
            continue
        if not B.is_abnormal(rd):
            continue
        reply = B.stub_reply(rd["smoke"])
        v = None if reply is None else json.loads(reply)
        if reply is None or B.empty_like(v):
            exp[k] = ("fallback", "HIGH", None)
        elif isinstance(v, dict):
            exp[k] = ("model", v.get("risk_level", "HIGH"), v)
        else:
            exp[k] = ("error", None, None)
    got = {}
    for g in scoring.triage_abnormal_readings(spark, data_dir, S.StandInScorer()).collect():
        kind = "error" if g.error else ("fallback" if g.model_failed else "model")
        got[(g.topic_partition, g.msg_offset)] = (
            kind, g.alert_level, None if g.model_prediction is None else json.loads(g.model_prediction))
    assert got == exp


def test_triage_messages_shapes(spark, small_dir):
    shapes = {frozenset(json.loads(r.message)) for r in scoring.triage_result_messages(spark, small_dir, S.StandInScorer()).collect()}
    reading = {"timestamp", "device_id", "temperature", "humidity", "smoke", "is_abnormal", "alert_level"}
    assert shapes <= {frozenset({"error", "original_data"}), frozenset(reading | {"model_prediction"}),
                      frozenset(reading | {"model_failed"})}


# The test scorer below runs in Python workers; send it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoScorer:
    """Replies with the payload itself, so every call is visible in the output."""

    def __call__(self, payload):
        return json.dumps({"risk_level": payload[:20], "confirmed_risk": True})


def test_scorer_sees_only_gated_rows(spark, small_dir):
    out = scoring.triage_abnormal_readings(spark, small_dir, scorer=EchoScorer())
    scored = out.filter(F.col("model_prediction").isNotNull()).count()
    errors = out.filter(F.col("error").isNotNull()).count()
    gated = len([1 for r in B.distinct(read_rows(small_dir, "sensor_messages"))
                 if not B.parse_reading(r["raw"])[1] and B.is_abnormal(B.parse_reading(r["raw"])[0])])
    assert scored == gated
    assert out.count() == gated + errors


def test_confirm_matches_bruteforce(spark, data_dir):
    exp = set()
    for k, e in B.detect(read_rows(data_dir, "sensor_messages")).items():
        if not e["is_fire_risk"]:
            continue
        exp.add((k, "rule", e["device_id"], e["alert_level"]))
        confirmed, level = _confirmation(B.stub_reply(e["smoke"]))
        if confirmed:
            exp.add((k, "confirmed", e["device_id"], level))
    got = {((g.topic_partition, g.msg_offset), g.stage, g.device_id, g.level)
           for g in scoring.confirm_fire_alerts(spark, data_dir, S.StandInScorer()).collect()}
    assert got == exp


def test_chain_matches_bruteforce(spark, data_dir):
    now = datetime.datetime(2024, 2, 1)
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reason, row = B.ingest_reason(r["raw"])
        if reason:
            continue
        rd, _ = B.parse_reading(r["raw"])
        risk = B.is_risk(rd)
        level = _confirmed(B.stub_reply(rd["smoke"])) if risk else None
        exp[(r["topic_partition"], r["msg_offset"])] = (row["device_id"], rd["timestamp"], risk,
                                                        "HIGH" if risk else "NORMAL", level)
    got = {(g.topic_partition, g.msg_offset): (g.device_id, g.rule_timestamp, g.is_fire_risk, g.alert_level,
                                               g.confirmed_level)
           for g in scoring.fire_alert_chain(spark, data_dir, S.StandInScorer(), now=now).collect()}
    assert got == exp


def _latest(calls, model):
    latest = {}
    for c in calls:
        if c["model"] != model:
            continue
        k = (c["topic_partition"], c["msg_offset"])
        if k not in latest or c["call_id"] > latest[k]["call_id"]:
            latest[k] = c
    return latest


def _level(v):
    if "risk_level" not in v:
        return "HIGH"
    return None if v["risk_level"] is None else B.json_text(v["risk_level"])


def test_replay_detector(spark, data_dir):
    latest = _latest(read_rows(data_dir, "inference_calls"), "fire_detector")
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        k = (r["topic_partition"], r["msg_offset"])
        rd, err = B.parse_reading(r["raw"])
        if err or not B.is_abnormal(rd):
            continue
        c = latest.get(k)
        v, usable = None, False
        if c and c["status"] == 200 and c["reply"] is not None:
            try:
                v, usable = B.loads_exact(c["reply"]), True
            except Exception:
                pass
        cid = c["call_id"] if c else None
        if not usable or B.empty_like(v):
            exp[k] = (cid, "fallback", "HIGH", True)
        elif isinstance(v, dict):
            exp[k] = (cid, "model", _level(v), None)
        else:
            exp[k] = (cid, "error", None, None)
    got = {(g.topic_partition, g.msg_offset): (g.call_id, g.outcome, g.alert_level, g.model_failed)
           for g in scoring.replay_detector_replies(spark, data_dir).collect()}
    assert got == exp


def test_replay_confirmations(spark, data_dir):
    latest = _latest(read_rows(data_dir, "inference_calls"), "fire_model")
    exp = {}
    for k, e in B.detect(read_rows(data_dir, "sensor_messages")).items():
        c = latest.get(k)
        if not e["is_fire_risk"] or not c or c["reply"] is None:
            continue
        try:
            v = B.loads_exact(c["reply"])
        except Exception:
            continue
        if isinstance(v, dict) and v and v.get("confirmed_risk"):
            exp[k] = (c["call_id"], e["device_id"], _level(v))
    got = {(g.topic_partition, g.msg_offset): (g.call_id, g.device_id, g.level)
           for g in scoring.replay_confirmations(spark, data_dir).collect()}
    assert got == exp


def test_stand_in_scorer_rounding():
    s = S.StandInScorer()
    # 2.5 and 3.5 round half to even: to 2 and 4.
    assert s('{"smoke": 0.0025}') == S.StandInScorer.REPLIES[2]
    assert s('{"smoke": 0.0035}') == S.StandInScorer.REPLIES[4]
    assert s('{"smoke": 0.007}') == S.StandInScorer.REPLIES[7]
    assert s('{"smoke": "0.009"}') == S.StandInScorer.REPLIES[9]
    for bad in ('{"smoke": Infinity}', '{"smoke": NaN}', '{"smoke": 0.01}'):
        try:
            s(bad)
            raised = False
        except Exception:
            raised = True
        assert raised


def test_call_stats_and_shapes(spark, data_dir):
    calls = read_rows(data_dir, "inference_calls")
    stats = {r.model: r for r in scoring.inference_call_stats(spark, data_dir).collect()}
    for model, r in stats.items():
        mine = [c for c in calls if c["model"] == model]
        assert r.requests == len(mine) == r.successes + r.errors + r.timeouts
        lat = [c["latency_us"] for c in mine if c["latency_us"] is not None]
        assert r.latency_us_total == (sum(lat) if lat else None)
    shapes = scoring.reply_shape_counts(spark, data_dir).collect()
    assert sum(r.calls for r in shapes) == len(calls)
    exp = {}
    for c in calls:
        text = c["reply"]
        if text is None:
            shape = "none"
        else:
            try:
                v = B.loads_exact(text)
                if B.empty_like(v):
                    shape = "empty"
                else:
                    shape = {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(v), "number")
            except Exception:
                shape = "invalid"
        key = (c["model"], c["status"], shape)
        exp[key] = exp.get(key, 0) + 1
    assert {(r.model, r.status, r.shape): r.calls for r in shapes} == exp


class CountingScorer:
    """Leaves one marker file per call, so calls can be counted across workers."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, payload):
        import os
        import uuid
        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return '{"risk_level": "LOW"}'


def test_durable_triage_calls_the_model_once_per_reading(spark, small_dir):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="emberflow-calls-")
    msgs = spark.read.parquet(os.path.join(small_dir, "sensor_messages.parquet"))
    out = scoring.triage_readings(msgs, CountingScorer(folder), durable=True)
    gated = out.filter(F.col("model_prediction").isNotNull()).count()
    out.count()
    out.collect()
    assert len(os.listdir(folder)) == gated


@pytest.mark.parametrize("status, any_status, reply", [
    (200, False, "{}"), (200, True, "{}"), (204, False, None), (204, True, "{}"), (500, False, None), (500, True, "{}"),
    (None, False, None), (None, True, None),
])
def test_http_scorer_takes_replies_by_status(monkeypatch, status, any_status, reply):
    import io
    import urllib.error
    import urllib.request

    class Reply(io.BytesIO):
        pass

    def urlopen(request, timeout):
        if status is None:
            raise TimeoutError
        if status >= 400:
            raise urllib.error.HTTPError(request.full_url, status, "failed", {}, io.BytesIO(b"{}"))
        answer = Reply(b"{}")
        answer.status = status
        return answer

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert S.HttpScorer("http://model.invalid", any_status=any_status)("{}") == reply


def test_a_model_that_echoes_its_input_is_published_unchanged(spark):
    from emberflow.operators.encode import triage_message
    nan = float("nan")
    row = spark.createDataFrame(
        [("t", "d", nan, 1.0, 2.0, True, '{"smoke":"NaN","a":[1]}', "HIGH", None, None, None)],
        "timestamp string, device_id string, temperature double, humidity double, smoke double, is_abnormal boolean, "
        "model_prediction string, alert_level string, error string, original_data string, model_failed boolean")
    text = row.select(triage_message()).first()[0]
    assert '"temperature":NaN' in text
    assert json.loads(text)["model_prediction"] == {"smoke": "NaN", "a": [1]}
    assert list(json.loads(text))[-2:] == ["model_prediction", "alert_level"]


def test_without_a_checkpoint_folder_no_model_is_called(spark, monkeypatch):
    from emberflow.sources import tables

    def missing(_):
        raise RuntimeError("spark.checkpoint.dir is not set")

    monkeypatch.setattr(tables, "checkpoint_root", missing)
    with pytest.raises(RuntimeError, match="checkpoint"):
        tables.materialize(spark.range(3), "replies")
