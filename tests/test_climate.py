"""Hourly history by location and deviating sensors, against plain restatements."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from emberflow.plans import climate
from tests.bruteforce import MEASURES
from tests.helpers import read_rows
from tests.test_incidents import by_asset, location_of


def clean(data_dir, rows):
    """(location, hour) -> (device, reading) of the readings that count."""
    last, placements, out = {}, by_asset(data_dir), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["id"]):
        last[r["device_id"], r["timestamp"]] = r
    for (device, ts), r in last.items():
        location = location_of(placements, device, ts - dt.timedelta(hours=8))[1]
        out[location, ts.replace(minute=0, second=0)].append((device, r))
    return out


def history_of(data_dir, rows):
    out = {}
    for key, own in clean(data_dir, rows).items():
        figures = []
        for m in MEASURES:
            values = [r[m] for _, r in own if math.isfinite(r[m])]
            figures += [pytest.approx(statistics.fmean(values)), max(values)] if values else [None, None]
        out[key] = len(own), len({d for d, _ in own}), *figures
    return out


def test_history_grows_with_the_stored_readings(spark, small_dir, scratch_dir):
    # The first run finds the first rows only; late ones of the second run fall into hours that exist.
    folder, rows = f"{scratch_dir}/climate", read_rows(small_dir, "sensor_rows")
    middle = sorted(r["id"] for r in rows)[len(rows) // 2]
    spark.read.parquet(f"{small_dir}/placements.parquet").write.parquet(f"{folder}/placements.parquet")
    stored = spark.read.parquet(f"{small_dir}/sensor_rows.parquet")
    for part, until in ((f"id <= {middle}", middle), (f"id > {middle}", math.inf), ("false", math.inf)):
        stored.filter(part).write.mode("append").parquet(f"{folder}/sensor_rows.parquet")
        got = climate.location_climate_history(spark, folder, f"{folder}/tables").collect()
        expected = history_of(small_dir, [r for r in rows if r["id"] <= until])
        assert {(r.location, r.hour): tuple(r[2:]) for r in got} == expected
        assert len(got) == len(expected)
    readings = climate.current(spark.read.parquet(f"{folder}/tables/readings"))
    assert readings.count() == len({(r["device_id"], r["timestamp"]) for r in rows})


def test_deviating_sensors(spark, data_dir):
    differences = defaultdict(list)
    for (location, _), own in clean(data_dir, read_rows(data_dir, "sensor_rows")).items():
        for m in MEASURES if location is not None else ():
            values = defaultdict(list)
            for device, r in own:
                if math.isfinite(r[m]):
                    values[device].append(r[m])
            levels = {d: statistics.median(v) for d, v in values.items()}
            for device, level in levels.items():
                others = [v for d, v in levels.items() if d != device]
                if len(others) >= 2:
                    differences[device, m].append(level - statistics.median(others))
    got = {(r.device_id, r.measure): (r.comparisons, r.deviation) for r in climate.find_miscalibrated_sensors(spark, data_dir).collect()}
    assert got == {k: (len(v), pytest.approx(statistics.median(v), abs=2e-6)) for k, v in differences.items()}
