"""Payloads through the whole service, stopped and started again on the way."""

import json
from collections import Counter

from emberflow.operators.scoring import StandInScorer
from emberflow.plans import ingest
from emberflow.streaming import service
from tests import bruteforce as B


def test_messages_reach_their_topics_once(spark, data_dir, scratch_dir):
    root = f"{scratch_dir}/service-{data_dir.rsplit('/', 1)[-1]}"
    payloads = service.payload_stream(spark, f"{data_dir}/raw_payloads.parquet")
    # The service stops after storing, before anything is forwarded.
    stages = service.service_stages(payloads, root, StandInScorer(), trigger=service.ONCE)
    for name in ("produce", "store"):
        stages[name]().awaitTermination()
    stored = spark.read.parquet(f"{root}/readings").count()
    runs = [service.payloads_through_topics(spark, data_dir, StandInScorer(), root).collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    assert spark.read.parquet(f"{root}/readings").count() == stored

    topics = {name: {} for name in service.TOPICS}
    for topic, payload_id, message in runs[0]:
        assert payload_id not in topics[topic]
        topics[topic][payload_id] = message
    sent = {r.payload_id: r.message for r in ingest.stamp_producer_payloads(spark, data_dir).collect()}
    assert topics["sensor-data"] == sent
    reasons = {i: B.ingest_reason(m)[0] for i, m in sent.items()}
    assert topics["flink-input"] == {i: m for i, m in sent.items() if reasons[i] is None}
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert Counter((r.msg_offset, r.reason) for r in rejects) == Counter((i, r) for i, r in reasons.items() if r)
    assert set(topics["flink-output"]) == set(topics["flink-input"])
    risks, abnormal = set(), set()
    for i, message in topics["flink-input"].items():
        reading, _ = B.parse_reading(message)
        risks |= {i} if B.is_risk(reading) else set()
        abnormal |= {i} if B.is_abnormal(reading) else set()
    assert {i for i, m in topics["flink-output"].items() if json.loads(m).get("is_fire_risk")} == risks
    assert set(topics["model-output"]) == abnormal


def test_new_payloads_are_added(spark, scratch_dir):
    # Payloads made up for the test.
    folder = f"{scratch_dir}/growing"
    for payload_id in (1, 2):
        rows = spark.sql(f"select {payload_id}L payload_id, timestamp_ntz '2024-01-01 00:00:00' emitted_at, 7L device_no, '{{\"smoke\": 0.9}}' payload")
        rows.write.mode("append").parquet(f"{folder}/raw_payloads.parquet")
        got = service.payloads_through_topics(spark, folder, StandInScorer(), f"{folder}/service").collect()
        assert Counter(r.topic for r in got) == dict.fromkeys(service.TOPICS, payload_id)


def test_payload_ids_may_be_large(spark, scratch_dir):
    # Payloads made up for the test.
    folder, ids = f"{scratch_dir}/large-ids", [7, 2**40 - 1, 2**40, 2**40 + 7, 2**63 - 1]
    spark.createDataFrame([(i,) for i in ids], "payload_id bigint").selectExpr(
        "payload_id", "timestamp_ntz '2024-01-01 00:00:00' emitted_at", "7L device_no", "'{\"smoke\": 0.9}' payload"
    ).write.parquet(f"{folder}/raw_payloads.parquet")
    got = service.payloads_through_topics(spark, folder, StandInScorer()).collect()
    assert sorted((r.topic, r.payload_id) for r in got) == sorted((t, i) for t in service.TOPICS for i in ids)
