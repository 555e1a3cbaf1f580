"""Arrival lag of readings and model-call latency percentiles."""

import datetime

from emberflow.plans import detection, scoring
from tests import bruteforce as B
from tests.helpers import read_rows


def test_late_reading_lag(spark, data_dir):
    exp = {}
    site = datetime.timezone(datetime.timedelta(hours=8))
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reason, row = B.ingest_reason(r["raw"])
        if reason or row["timestamp"] is None:
            continue
        reading = row["timestamp"].replace(tzinfo=site)
        lag = (r["broker_ts"] - reading).total_seconds()
        key = (row["device_id"], r["broker_ts"].astimezone(datetime.timezone.utc).date())
        exp.setdefault(key, []).append(lag)
    got = {(g.device_id, g.day): g for g in detection.late_reading_lag(spark, data_dir).collect()}
    assert set(got) == set(exp)
    for k, lags in exp.items():
        g = got[k]
        assert g.readings == len(lags)
        assert abs(g.mean_lag_s - sum(lags) / len(lags)) < 1e-6
        assert abs(g.max_lag_s - max(lags)) < 1e-6
        assert g.late_readings == sum(1 for x in lags if x > 3600)


def test_latency_percentiles_bracket_the_exact_ones(spark, data_dir):
    calls = [c for c in read_rows(data_dir, "inference_calls") if c["latency_us"] is not None]
    groups = {}
    for c in calls:
        hour = c["request_ts"].astimezone(datetime.timezone.utc).replace(minute=0, second=0, microsecond=0)
        groups.setdefault((c["model"], hour.replace(tzinfo=None)), []).append(c["latency_us"])
    got = scoring.inference_latency_percentiles(spark, data_dir).collect()
    assert sum(g.calls for g in got) == len(calls)
    for g in got:
        key = (g.model, datetime.datetime.fromtimestamp(g.hour.timestamp(), datetime.timezone.utc).replace(tzinfo=None))
        vals = sorted(groups[key])
        assert g.calls == len(vals)
        assert vals[0] <= g.p50_us <= g.p95_us <= g.p99_us <= vals[-1]
        # With at most a few thousand values per group the sketch is exact.
        n = len(vals)
        assert g.p50_us == vals[max(0, -(-n * 50 // 100) - 1)]


def test_duplicate_landing_report(spark, data_dir):
    from emberflow.plans import ingest
    rows = read_rows(data_dir, "sensor_messages")
    copies, first = {}, {}
    for r in rows:
        k = (r["topic_partition"], r["msg_offset"])
        copies[k] = copies.get(k, 0) + 1
        first[k] = r
    positions = {}
    for k, r in first.items():
        if r["raw"] is not None:
            positions[r["raw"]] = positions.get(r["raw"], 0) + 1
    exp = {}
    for k, r in first.items():
        key = (k[0], r["broker_ts"].astimezone(datetime.timezone.utc).date())
        e = exp.setdefault(key, [0, 0, 0, 0])
        e[0] += copies[k]
        e[1] += 1
        e[2] += copies[k] - 1
        e[3] += 1 if r["raw"] is not None and positions[r["raw"]] > 1 else 0
    got = {(g.topic_partition, g.day): [g.landed_rows, g.records, g.extra_copies, g.resent_records]
           for g in ingest.duplicate_landing_report(spark, data_dir).collect()}
    assert got == exp


def test_detector_call_gaps(spark, data_dir):
    from emberflow.plans import scoring as PS
    abnormal = set()
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        rd, err = B.parse_reading(r["raw"])
        if not err and B.is_abnormal(rd):
            abnormal.add((r["topic_partition"], r["msg_offset"]))
    calls = {}
    for c in read_rows(data_dir, "inference_calls"):
        if c["model"] == "fire_detector" and c["topic_partition"] is not None and c["msg_offset"] is not None:
            k = (c["topic_partition"], c["msg_offset"])
            calls[k] = calls.get(k, 0) + 1
    exp = {k: ("abnormal_not_called", 0) for k in abnormal if k not in calls}
    exp.update({k: ("called_not_abnormal", n) for k, n in calls.items() if k not in abnormal})
    got = {(g.topic_partition, g.msg_offset): (g.issue, g.calls) for g in PS.detector_call_gaps(spark, data_dir).collect()}
    assert got == exp


def test_stale_series_report(spark, data_dir):
    from emberflow.operators.metrics import DEFAULT_GRID
    from emberflow.plans import monitoring
    end = DEFAULT_GRID.end
    newest = {}
    for r in read_rows(data_dir, "metric_samples"):
        if r["ts"] > end:
            continue
        kept = sorted((l["name"], l["value"]) for l in r["labels"] if l["value"])
        series = r["metric"] + "{" + ",".join(f'{k}="{v}"' for k, v in kept) + "}"
        key = (r["ts"], float("inf") if r["value"] != r["value"] else r["value"])
        if series not in newest or key > newest[series][0]:
            newest[series] = (key, r["value"])
    got = {g.series: g for g in monitoring.stale_series_report(spark, data_dir).collect()}
    assert set(got) == set(newest)
    for series, ((ts, _), value) in newest.items():
        g = got[series]
        assert g.last_ts.timestamp() == ts.timestamp()
        if value != value:
            assert g.status == "stale_marker"
        else:
            assert g.last_value == value
            assert g.status == ("silent" if (end - ts).total_seconds() >= 300 else "live")


def _utc_hour(ts):
    return ts.astimezone(datetime.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)


def _hour_of(g):
    return datetime.datetime.fromtimestamp(g.hour.timestamp(), datetime.timezone.utc).replace(tzinfo=None)


def _latest_calls(data_dir, model):
    latest = {}
    for c in read_rows(data_dir, "inference_calls"):
        if c["model"] != model:
            continue
        k = (c["topic_partition"], c["msg_offset"])
        if k not in latest or c["call_id"] > latest[k]["call_id"]:
            latest[k] = c
    return latest


def test_triage_outcome_rates(spark, data_dir):
    latest = _latest_calls(data_dir, "fire_detector")
    exp = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        k = (r["topic_partition"], r["msg_offset"])
        rd, err = B.parse_reading(r["raw"])
        if err:
            outcome, uncalled = "error_record", False
        elif B.is_abnormal(rd):
            c = latest.get(k)
            uncalled = c is None
            v, usable = None, False
            if c and c["status"] == 200 and c["reply"] is not None:
                try:
                    v, usable = B.loads_exact(c["reply"]), True
                except Exception:
                    pass
            if not usable or B.empty_like(v):
                outcome = "fallback"
            elif isinstance(v, dict):
                outcome = "model"
            else:
                outcome = "error"
        else:
            continue
        e = exp.setdefault(_utc_hour(r["broker_ts"]), {"records": 0, "uncalled": 0})
        e["records"] += 1
        e["uncalled"] += uncalled
        e[outcome] = e.get(outcome, 0) + 1
    got = {_hour_of(g): g for g in scoring.triage_outcome_rates(spark, data_dir).collect()}
    assert set(got) == set(exp)
    for hour, e in exp.items():
        g = got[hour]
        readings = e["records"] - e.get("error_record", 0)
        assert (g.records, g.readings, g.uncalled) == (e["records"], readings, e["uncalled"])
        assert (g.model_results, g.fallbacks, g.bad_replies, g.error_records) == (
            e.get("model", 0), e.get("fallback", 0), e.get("error", 0), e.get("error_record", 0))
        if readings:
            assert abs(g.fallback_share - e.get("fallback", 0) / readings) < 1e-12
            assert abs(g.model_share - e.get("model", 0) / readings) < 1e-12
        else:
            assert g.fallback_share is None and g.model_share is None
        assert abs(g.error_record_share - e.get("error_record", 0) / e["records"]) < 1e-12


def test_confirmed_alerts_per_hour(spark, data_dir):
    latest = _latest_calls(data_dir, "fire_model")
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
            if "risk_level" not in v:
                level = "HIGH"
            else:
                level = None if v["risk_level"] is None else B.json_text(v["risk_level"])
            exp.setdefault((_utc_hour(c["request_ts"]), level), []).append(e["device_id"])
    got = {(_hour_of(g), g.level): (g.alerts, g.devices)
           for g in scoring.confirmed_alerts_per_hour(spark, data_dir).collect()}
    assert got == {k: (len(d), len({x for x in d if x is not None})) for k, d in exp.items()}


def test_device_silence_report(spark, data_dir):
    rows = read_rows(data_dir, "sensor_messages")
    end = max(r["broker_ts"] for r in rows)
    last = {}
    for r in rows:
        rd, err = B.parse_reading(r["raw"])
        if err:
            continue
        d = rd["device_id"]
        if d not in last or r["broker_ts"] > last[d]:
            last[d] = r["broker_ts"]
    got = {g.device_id: g for g in detection.device_silence_report(spark, data_dir, silent_after_s=600).collect()}
    assert set(got) == set(last)
    for d, ts in last.items():
        g = got[d]
        silent = (end - ts).total_seconds()
        assert g.last_broker_ts.timestamp() == ts.timestamp()
        assert abs(g.silent_s - silent) < 1e-6
        assert g.status == ("silent" if silent >= 600 else "live")


def test_model_call_delay(spark, data_dir):
    landed = {(r["topic_partition"], r["msg_offset"]): r["broker_ts"] for r in read_rows(data_dir, "sensor_messages")}
    first = {}
    for c in read_rows(data_dir, "inference_calls"):
        k = (c["topic_partition"], c["msg_offset"])
        if None in k:
            continue
        mk = (c["model"], k)
        if mk not in first or c["request_ts"] < first[mk]:
            first[mk] = c["request_ts"]
    exp = {}
    for (model, k), ts in first.items():
        if k in landed:
            exp.setdefault((model, _utc_hour(landed[k])), []).append((ts - landed[k]).total_seconds())
    got = {(g.model, _hour_of(g)): g for g in scoring.model_call_delay(spark, data_dir, late_after_s=1.0).collect()}
    assert set(got) == set(exp)
    for key, delays in exp.items():
        g = got[key]
        assert g.records == len(delays)
        assert abs(g.mean_delay_s - sum(delays) / len(delays)) < 1e-6
        assert abs(g.max_delay_s - max(delays)) < 1e-6
        assert g.late_records == sum(1 for d in delays if d > 1.0)


def test_reading_cadence_gaps(spark, data_dir):
    per_device = {}
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        rd, err = B.parse_reading(r["raw"])
        if err:
            continue
        per_device.setdefault(rd["device_id"], []).append((r["broker_ts"], r["topic_partition"], r["msg_offset"]))
    exp = set()
    for d, arrivals in per_device.items():
        arrivals.sort()
        gaps = [(a[0], b[0], (b[0] - a[0]) / datetime.timedelta(microseconds=1))
                for a, b in zip(arrivals, arrivals[1:])]
        if not gaps:
            continue
        vals = sorted(g[2] for g in gaps)
        usual = vals[max(0, -(-len(vals) * 50 // 100) - 1)]
        exp |= {(d, s.timestamp(), e.timestamp(), us / 1e6, usual / 1e6) for s, e, us in gaps if us > 3.0 * usual}
    got = {(g.device_id, g.gap_start.timestamp(), g.gap_end.timestamp(), g.gap_s, g.usual_gap_s)
           for g in detection.reading_cadence_gaps(spark, data_dir, factor=3.0).collect()}
    assert got == exp


def test_alert_escalation_runs(spark, data_dir):
    latest = _latest_calls(data_dir, "fire_model")
    hours = {}
    for k, e in B.detect(read_rows(data_dir, "sensor_messages")).items():
        c = latest.get(k)
        if not e["is_fire_risk"] or not c or c["reply"] is None:
            continue
        try:
            v = B.loads_exact(c["reply"])
        except Exception:
            continue
        if isinstance(v, dict) and v and v.get("confirmed_risk"):
            per = hours.setdefault(e["device_id"], {})
            h = _utc_hour(c["request_ts"])
            per[h] = per.get(h, 0) + 1
    exp = set()
    one = datetime.timedelta(hours=1)
    for d, per in hours.items():
        run = []
        for h in sorted(per) + [None]:
            if run and (h is None or h - run[-1] != one):
                exp.add((d, run[0], run[-1], len(run), sum(per[x] for x in run)))
                run = []
            if h is not None:
                run.append(h)
    got = {(g.device_id, _utc_naive(g.run_start), _utc_naive(g.run_end), g.hours, g.alerts)
           for g in scoring.alert_escalation_runs(spark, data_dir).collect()}
    assert got == exp


def _utc_naive(ts):
    return datetime.datetime.fromtimestamp(ts.timestamp(), datetime.timezone.utc).replace(tzinfo=None)
