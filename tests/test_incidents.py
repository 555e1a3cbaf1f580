"""Placements, runs of rows, and what is reported by location."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

from emberflow.operators import runs
from emberflow.operators.placements import with_location
from emberflow.plans import images, incidents, scoring
from pyspark.sql import functions as F
from tests import bruteforce as B
from tests.helpers import read_rows

T0 = dt.datetime(2024, 1, 1, 22, 0)


def utc(ts):
    """Collected and read timestamps alike, as naive UTC."""
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def location_of(placements, asset, ts):
    """(found, location) of the latest placement not after ``ts``."""
    own = [p for p in placements.get(asset, ()) if utc(p["placed_at"]) <= ts]
    best = max(own, key=lambda p: (p["placed_at"], p["placement_id"]), default=None)
    return best is not None, best and best["location"]


def by_asset(data_dir):
    out = defaultdict(list)
    for p in read_rows(data_dir, "placements"):
        out[p["asset"]].append(p)
    return out


def test_location_in_force(spark):
    log = [(1, "a", T0, "x"), (2, "a", T0, "y"), (3, "a", T0 + dt.timedelta(days=3), None), (4, "b", T0 + dt.timedelta(hours=1), "z")]
    placements = spark.createDataFrame(log, "placement_id long, asset string, placed_at timestamp, location string")
    hours = {("a", -1): (False, None), ("a", 0): (True, "y"), ("a", 50): (True, "y"), ("a", 72): (True, None), ("a", 400): (True, None),
             ("b", 0): (False, None), ("b", 1): (True, "z"), ("b", 300): (True, "z"), (None, 5): (False, None), ("c", 5): (False, None)}
    rows = spark.createDataFrame([(a, h, T0 + dt.timedelta(hours=h)) for a, h in hours], "asset string, h int, ts timestamp")
    got = with_location(rows, placements, F.lit(T0 + dt.timedelta(hours=400)))
    assert {(r.asset, r.h): (r.placed, r.location) for r in got.collect()} == hours
    none = with_location(rows, placements.limit(0), F.lit(T0 + dt.timedelta(hours=400)))
    assert {(r.placed, r.location) for r in none.collect()} == {(False, None)}


def test_detections_by_location(spark, data_dir):
    placements, expected = by_asset(data_dir), defaultdict(Counter)
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reading, error = B.parse_reading(r["raw"])
        ts = utc(r["broker_ts"])
        location = None if error else location_of(placements, reading["device_id"], ts)[1]
        expected[location, ts.date()].update(
            messages=1, stored=B.ingest_reason(r["raw"])[0] is None, fire_risks=not error and B.is_risk(reading)
        )
    got = {(r.location, r.day): r for r in incidents.fire_detections_by_location(spark, data_dir).collect()}
    assert {k: (r.messages, r.stored, r.fire_risks) for k, r in got.items()} == {
        k: (c["messages"], c["stored"], c["fire_risks"]) for k, c in expected.items()
    }
    for r in got.values():
        assert r.band == next(b for n, b in ((30, "red"), (20, "orange"), (10, "yellow"), (0, "green")) if r.fire_risks >= n)


def test_incidents(spark, data_dir):
    placements = by_asset(data_dir)
    arrived = {(r["topic_partition"], r["msg_offset"]): utc(r["broker_ts"]) for r in read_rows(data_dir, "sensor_messages")}
    evidence = [("s", r.device_id, arrived[r.topic_partition, r.msg_offset]) for r in scoring.replay_confirmations(spark, data_dir).collect()]
    modified = {r["path"]: utc(r["modification_time"]) for r in read_rows(data_dir, "image_files")}
    frames = {r.image_path for r in images.detect_image_objects(spark, data_dir).collect() if r.label in ("fire", "smoke")}
    for path in frames:
        folders = path.strip("/").split("/")[:-1]
        evidence.append(("c", "/".join(folders[2:4]) if len(folders) > 3 else path, modified[path]))
    at = defaultdict(list)
    for kind, asset, ts in evidence:
        at[location_of(placements, asset, ts)[1] or asset].append((ts, kind, asset))
    expected = set()
    for location, own in at.items():
        own.sort(key=lambda e: e[0])
        begins = [0, *(i for i in range(1, len(own)) if (own[i][0] - own[i - 1][0]).total_seconds() > 600), len(own)]
        for i, j in itertools.pairwise(begins):
            sensors = [e[2] for e in own[i:j] if e[1] == "s"]
            expected.add((location, own[i][0], own[j - 1][0], len(sensors), j - i - len(sensors), len(set(sensors))))
    got = incidents.location_fire_incidents(spark, data_dir).collect()
    assert {(r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_runs_cross_hours(spark):
    minutes = [0, 9, 19, 30, 55, 64, 64, 74, 84, 95, 300, 361, 371]
    rows = spark.createDataFrame([(k, T0 + dt.timedelta(minutes=m), m % 2) for k in ("x", None) for m in minutes], "k string, ts timestamp, odd int")
    got = runs.runs_by_gap(rows, "k", 600, ["odd"]).groupBy("k", "started_at", "ended_at").agg(F.sum("rows")).collect()
    spans = [(0, 19, 3), (30, 30, 1), (55, 84, 5), (95, 95, 1), (300, 300, 1), (361, 371, 2)]
    assert {(r[0], *((utc(t) - T0).total_seconds() / 60 for t in r[1:3]), r[3]) for r in got} == {(k, *s) for k in ("x", None) for s in spans}

    states = rows.filter("k = 'x'").dropDuplicates(["ts"])
    got = runs.runs_by_state(states, ["k"], "odd").orderBy("started_at").collect()
    once = sorted(set(minutes))
    expected = [(odd, list(own)) for odd, own in itertools.groupby(once, lambda m: m % 2)]
    assert [(r.odd, (utc(r.started_at) - T0).total_seconds() / 60, r.rows) for r in got] == [(o, m[0], len(m)) for o, m in expected]
    assert [r.ended_at for r in got] == [r.started_at for r in got[1:]] + [None]


def test_dossiers(spark, data_dir):
    placements, seen = by_asset(data_dir), defaultdict(list)
    for r in B.distinct(read_rows(data_dir, "sensor_messages")):
        reading, error = B.parse_reading(r["raw"])
        if not error:
            ts, device = utc(r["broker_ts"]), reading["device_id"]
            seen[location_of(placements, device, ts)[1] or device].append((ts, device, reading, None))
    for r in read_rows(data_dir, "image_files"):
        folders, ts = r["path"].strip("/").split("/")[:-1], utc(r["modification_time"])
        camera = "/".join(folders[2:4]) if len(folders) > 3 else r["path"]
        seen[location_of(placements, camera, ts)[1] or camera].append((ts, camera, None, r["path"]))
    expected = {}
    for i in incidents.location_fire_incidents(spark, data_dir).collect():
        begin, end = utc(i.started_at) - dt.timedelta(seconds=600), utc(i.ended_at)
        own = [e for e in seen[i.location] if begin <= e[0] <= end]
        readings = [e for e in own if e[2]]
        hits = [e[0] for e in readings if B.is_risk(e[2])]
        highest = [max((e[2][m] for e in readings if e[2][m] == e[2][m]), default=None) for m in ("temperature", "smoke")]
        images_seen = [(e[0], e[3]) for e in own if e[3]]
        expected[i.location, utc(i.started_at), end] = (
            len(readings), len({e[1] for e in readings}), len(hits), min(hits, default=None), *highest, max(images_seen, default=(0, None))[1],
        )
    got = incidents.fire_incident_dossiers(spark, data_dir).collect()
    assert {(r[0], utc(r[1]), utc(r[2])): (*r[3:6], r[6] and utc(r[6]), *r[7:]) for r in got} == expected
