"""Ingest validation, reject reasons, reconciliation, legacy backfill and envelopes."""

import datetime
import json

from emberflow.plans import ingest
from tests import bruteforce as B
from tests.helpers import by_key, read_rows, same

NOW = datetime.datetime(2024, 2, 1, 12, 0, 0)


def _expected(data_dir):
    stored, rejected = {}, {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        key = (r["topic_partition"], r["msg_offset"])
        reason, row = B.ingest_reason(r["raw"])
        if reason:
            rejected[key] = reason
        else:
            row["timestamp"] = row["timestamp"] or NOW
            stored[key] = row
    return stored, rejected


def test_stored_rows_match_bruteforce(spark, data_dir):
    stored, _ = _expected(data_dir)
    got = by_key([r.asDict() for r in ingest.ingest_sensor_messages(spark, data_dir, now=NOW).collect()],
                 "topic_partition", "msg_offset")
    assert set(got) == set(stored)
    for k, e in stored.items():
        for c, v in e.items():
            assert same(got[k][c], v), (k, c)
    ids = [g["id"] for g in got.values()]
    assert len(set(ids)) == len(ids)


def test_rejects_match_bruteforce(spark, data_dir):
    _, rejected = _expected(data_dir)
    got = {(r.topic_partition, r.msg_offset): r.reason for r in ingest.ingest_rejects(spark, data_dir).collect()}
    assert got == rejected


def test_audit_balances(spark, data_dir):
    stored, rejected = _expected(data_dir)
    a = ingest.ingest_audit(spark, data_dir).first()
    assert a.landed_rows == len(read_rows(data_dir, "sensor_messages"))
    assert a.messages == len(stored) + len(rejected)
    assert (a.stored, a.rejected, a.forwarded) == (len(stored), len(rejected), len(stored))


def test_reject_counts_sum_to_rejects(spark, data_dir):
    _, rejected = _expected(data_dir)
    rows = ingest.reject_counts_by_reason(spark, data_dir).collect()
    assert sum(r.rejects for r in rows) == len(rejected)
    by_reason = {}
    for r in rows:
        by_reason[r.reason] = by_reason.get(r.reason, 0) + r.rejects
    exp = {}
    for reason in rejected.values():
        exp[reason] = exp.get(reason, 0) + 1
    assert by_reason == exp


def test_legacy_dump(spark, data_dir):
    got = {r.line_no: r for r in ingest.backfill_legacy_dump(spark, data_dir).collect()}
    for row in read_rows(data_dir, "legacy_dump"):
        line = row["line"]
        repaired = line.startswith("{'") and line.endswith("'}")
        text = line.replace("'", '"') if repaired else line
        try:
            exp = B.loads_exact(text)
            ok = True
        except Exception:
            ok = False
        g = got[row["line_no"]]
        assert g.repaired == repaired
        assert (g.parsed is not None) == ok
        if ok:
            assert json.loads(g.parsed) == exp


def test_payload_envelopes(spark, data_dir):
    got = {r.payload_id: json.loads(r.message) for r in ingest.stamp_producer_payloads(spark, data_dir).collect()}
    n = 0
    for p in read_rows(data_dir, "raw_payloads"):
        try:
            body = B.loads_exact(p["payload"])
        except Exception:
            body = None
        if not isinstance(body, dict):
            assert p["payload_id"] not in got
            continue
        n += 1
        exp = {"timestamp": p["emitted_at"].strftime("%Y-%m-%d %H:%M:%S"),
               "device_id": "device_%03d" % p["device_no"], **body}
        assert got[p["payload_id"]] == exp
    assert len(got) == n


def test_reject_counts_per_day(spark, data_dir):
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reason, _ = B.ingest_reason(r["raw"])
        if reason:
            key = (r["broker_ts"].astimezone(datetime.timezone.utc).date(), reason)
            exp[key] = exp.get(key, 0) + 1
    got = {(g.day, g.reason): g.rejects for g in ingest.reject_counts_by_reason(spark, data_dir).collect()}
    assert got == exp
