"""Loading an old dump into the readings table."""

import datetime as dt
import math

from emberflow.plans import history
from tests import bruteforce as B
from tests.helpers import read_rows


def reading_key(r):
    return (r["device_id"], r["timestamp"], *("nan" if math.isnan(r[m]) else r[m] + 0.0 for m in B.MEASURES))


def outcome_of(line):
    """(outcome, reading); no reading if the line is refused."""
    if line is not None and line.startswith("{'") and line.endswith("'}"):
        line = line.replace("'", '"')
    reason, row = B.ingest_reason(line)
    if reason in ("invalid_json", "not_object"):
        return "unreadable", None
    return ("rejected", None) if reason or row["timestamp"] is None else ("loaded", row)


def expected_outcomes(lines, stored):
    seen, out = {reading_key(r) for r in stored}, {}
    for r in sorted(lines, key=lambda r: r["line_no"]):
        outcome, row = outcome_of(r["line"])
        if row and reading_key(row) in seen:
            outcome = "duplicate"
        elif row:
            seen.add(reading_key(row))
        out[r["line_no"]] = outcome, row and reading_key(row)
    return out


def outcomes(rows):
    return {r.line_no: (r.outcome, reading_key(r.asDict()) if r.device_id is not None else None) for r in rows}


def test_load_is_complete_and_repeatable(spark, data_dir, scratch_dir):
    table = f"{scratch_dir}/readings-{data_dir.rsplit('/', 1)[-1]}"
    lines, stored = read_rows(data_dir, "legacy_dump"), read_rows(data_dir, "sensor_rows")
    expected = expected_outcomes(lines, stored)
    assert outcomes(history.load_legacy_readings(spark, data_dir, table).collect()) == expected
    loaded = [r.asDict() for r in spark.read.parquet(table).collect()]
    assert sorted(map(reading_key, loaded), key=str) == sorted((k for o, k in expected.values() if o == "loaded"), key=str)
    assert len({r["id"] for r in [*loaded, *stored]}) == len(loaded) + len(stored)
    rejects = spark.read.parquet(f"{table}-rejects")
    assert {r.line_no: r.outcome for r in rejects.collect()} == {n: o for n, (o, k) in expected.items() if k is None}

    again = outcomes(history.load_legacy_readings(spark, data_dir, table).collect())
    assert again == {n: ("duplicate" if o == "loaded" else o, k) for n, (o, k) in expected.items()}
    assert spark.read.parquet(table).count() == len(loaded)
    assert spark.read.parquet(f"{table}-rejects").count() == len({n for n, (_, k) in expected.items() if k is None})


def test_equal_readings(spark):
    # Lines made up for the test.
    def line(temperature, smoke="0.0", when="2024-01-01 08:00:00"):
        return f'{{"device_id": "d", "timestamp": "{when}", "temperature": {temperature}, "smoke": {smoke}}}'

    lines = [line('"NaN"'), line(5), line(5), line(6, "-0.0"), line(6), line("null"), '{"temperature": 1}', "[1]", None, "# note"]
    at = dt.datetime(2024, 1, 1, 8)
    stored = spark.createDataFrame([(1, "d", at, math.nan, 0.0, 0.0), (2, "D", at, 5.0, 0.0, 0.0)], history.STORED_SCHEMA)
    dump = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: r.outcome for r in history.legacy_outcomes(dump, stored).collect()}
    assert [got[n] for n in range(10)] == [
        "duplicate", "loaded", "duplicate", "loaded", "duplicate", "rejected", "rejected", "unreadable", "unreadable", "unreadable",
    ]
