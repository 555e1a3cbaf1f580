"""What the models said about rule hits, against plain restatements."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from emberflow.operators import confirmation_model as C
from emberflow.operators.scoring import StandInScorer
from emberflow.plans import scoring, tuning
from tests import bruteforce as B
from tests.helpers import read_rows


def last_calls(data_dir, model):
    calls = sorted((c for c in read_rows(data_dir, "inference_calls") if c["model"] == model), key=lambda c: c["call_id"])
    return {(c["topic_partition"], c["msg_offset"]): c for c in calls}


def reply_of(call):
    try:
        return B.loads_exact(call["reply"])
    except Exception:
        return None


def verdict(call):
    reply = reply_of(call) if call else None
    if isinstance(reply, dict) and "confirmed_risk" in reply:
        if reply["confirmed_risk"]:
            return "confirmed"
        if call["status"] == 200:
            return "rejected"
    return "unjudged"


def readings(data_dir):
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reading, error = B.parse_reading(r["raw"])
        if not error:
            yield (r["topic_partition"], r["msg_offset"]), r["broker_ts"].astimezone(dt.timezone.utc), reading


def test_threshold_backtest(spark, data_dir):
    calls = last_calls(data_dir, "fire_model")
    hits = [(r, verdict(calls.get(key))) for key, _, r in readings(data_dir) if B.is_risk(r)]
    got = tuning.rule_threshold_backtest(spark, data_dir).collect()
    assert len({r[:3] for r in got}) == len(got) == 144
    everything = sum(v == "confirmed" for _, v in hits)
    for r in got:
        left = Counter(v for h, v in hits if (
            B.gt(h["temperature"], r.temperature_limit) and B.lt(h["humidity"], r.humidity_limit)) or B.gt(h["smoke"], r.smoke_limit))
        assert (r.hits, r.confirmed, r.rejected, r.unjudged) == (left.total(), left["confirmed"], left["rejected"], left["unjudged"])
        judged = left["confirmed"] + left["rejected"]
        assert r.precision == (left["confirmed"] / judged if judged else None)
        assert r.recall == (left["confirmed"] / everything if everything else None)


def test_model_disagreement(spark, data_dir):
    confirmations, ratings, expected = last_calls(data_dir, "fire_model"), last_calls(data_dir, "fire_detector"), defaultdict(Counter)
    for key, ts, reading in readings(data_dir):
        hit, abnormal = B.is_risk(reading), B.is_abnormal(reading)
        if not (hit or abnormal):
            continue
        said, call = verdict(confirmations.get(key)), ratings.get(key)
        rating = reply_of(call) if call and call["status"] == 200 else None
        rated = abnormal and isinstance(rating, dict) and bool(rating)
        level = rating.get("risk_level", "HIGH") if rated else None
        expected[reading["device_id"], ts.date()].update(
            hits=hit, hits_confirmed=hit and said == "confirmed", hits_rejected=hit and said == "rejected", abnormal=abnormal,
            abnormal_rated=rated, abnormal_disagreed=rated and (level is None or B.json_text(level).strip().upper() not in ("HIGH", "CRITICAL")),
        )
    got = tuning.model_disagreement_by_device(spark, data_dir).collect()
    assert {(r.device_id, r.day): tuple(r[2:]) for r in got} == {k: tuple(c.values()) for k, c in expected.items()}


def test_learned_tree_finds_the_limit(spark):
    rng = random.Random(1)
    rows = [(rng.uniform(20, 90), rng.choice([math.nan, rng.uniform(0, 60)]), rng.uniform(0.3, 1)) for _ in range(3000)]
    hits = spark.createDataFrame([(*r, r[2] > 0.83) for r in rows], "temperature double, humidity double, smoke double, confirmed boolean")
    tree = C.learn_confirmation(hits)
    odd = spark.createDataFrame([(math.nan, math.inf, math.nan, False)], hits.schema)
    got = hits.unionByName(odd).withColumn("p", C.probability(tree)).collect()
    assert sum((r.p > 0.5) == r.confirmed for r in got) >= 0.97 * len(got)
    assert all(0 < r.p < 1 for r in got)
    scorer = C.LearnedScorer(tree)
    for r in got[:200]:
        assert json.loads(scorer(json.dumps(r.asDict())))["score"] == r.p
    assert C.learn_confirmation(hits.limit(0)) == {"probability": 0.5}


def test_verdicts_without_a_pattern_give_their_share(spark):
    rng = random.Random(2)
    hits = spark.createDataFrame(
        [(rng.uniform(35, 90), rng.uniform(0, 40), rng.random(), rng.random() < 0.3) for _ in range(2000)],
        "temperature double, humidity double, smoke double, confirmed boolean",
    )
    assert C.learn_confirmation(hits)["probability"] == pytest.approx(0.3, abs=0.05)


def test_saved_model_confirms_alerts(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/confirmation-model"
    middle = sorted(ts for _, ts, r in readings(small_dir) if B.is_risk(r))[60].replace(tzinfo=None)
    scored = tuning.learn_hit_confirmation(spark, small_dir, middle, path).collect()
    calls = last_calls(small_dir, "fire_model")
    expected = {
        key: verdict(calls.get(key)) == "confirmed" for key, ts, r in readings(small_dir)
        if B.is_risk(r) and ts.replace(tzinfo=None) >= middle and verdict(calls.get(key)) != "unjudged"
    }
    assert {(r.topic_partition, r.msg_offset): r.confirmed for r in scored} == expected
    alerts = scoring.confirm_fire_alerts(spark, small_dir, C.LearnedScorer(C.load_tree(spark, path))).collect()
    chance = {(r.topic_partition, r.msg_offset): r.probability for r in scored}
    confirmed = {(r.topic_partition, r.msg_offset) for r in alerts if r.stage == "confirmed"}
    assert {k for k, p in chance.items() if p > 0.5} == confirmed & set(chance)


def test_lost_alerts_are_recovered_once(spark, small_dir, scratch_dir):
    calls, root = last_calls(small_dir, "fire_model"), f"{scratch_dir}/recovered"
    expected = {}
    for key, _, reading in readings(small_dir):
        call = calls.get(key)
        if B.is_risk(reading) and verdict(call) == "unjudged":
            said = json.loads(B.stub_reply(reading["smoke"]) or "null")
            judged = isinstance(said, dict) and "confirmed_risk" in said
            outcome = ("confirmed" if said["confirmed_risk"] else "rejected") if judged else "unanswered"
            level = said.get("risk_level", "HIGH") if outcome == "confirmed" else None
            cause = "never_called" if call is None else "no_verdict" if call["status"] == 200 else "failed"
            expected[key] = reading["device_id"], cause, outcome, level

    def run():
        got = tuning.recover_unanswered_hits(spark, small_dir, StandInScorer(), root).collect()
        return {(r.topic_partition, r.msg_offset): tuple(r[2:]) for r in got}

    assert run() == expected
    assert run() == {k: v for k, v in expected.items() if v[2] == "unanswered"}
    assert spark.read.parquet(f"{root}/alerts").count() == sum(v[2] == "confirmed" for v in expected.values())
