"""Metric queries against their reference SQL, and counter edge cases by hand."""

import datetime
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from emberflow.__main__ import JOBS
from emberflow.operators import metrics as M
from emberflow.plans import monitoring
from emberflow.plans.oracle import ORACLE_SQL
from emberflow.session import configure_session


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_against_reference_sql(spark, data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("metric_samples", "inference_calls", "sensor_messages", "sensor_rows", "image_files", "jmx_beans",
              "class_dictionary"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    exp = con.execute(ORACLE_SQL[name]).fetchall()
    cols = [c[0] for c in con.description]
    got = JOBS[name](spark, data_dir).select(*cols).collect()
    key = str
    assert sorted((tuple(_norm(x) for x in r) for r in got), key=key) == \
        sorted((tuple(_norm(x) for x in r) for r in exp), key=key)


BASE = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _samples(spark, rows):
    """Samples of one series with made-up values, ``rows`` = (metric, seconds after BASE, value)."""
    configure_session(spark)
    return spark.createDataFrame(
        [(m, [{"name": "job", "value": "j"}], BASE + datetime.timedelta(seconds=s), v) for m, s, v in rows],
        "metric string, labels array<struct<name:string,value:string>>, ts timestamp, value double")


def _offset(ts):
    """Seconds after BASE of a collected (local, naive) timestamp."""
    return int(ts.timestamp() - BASE.timestamp())


def _grid(seconds):
    return M.StepGrid(start=BASE, end=BASE + datetime.timedelta(seconds=seconds))


def test_counter_rate_handles_resets_and_gaps(spark):
    # Counter 10, 20, 5 (reset), 15 every 60 s, then a 20-minute gap, then one sample.
    rows = [("c_total", 0, 10.0), ("c_total", 60, 20.0), ("c_total", 120, 5.0), ("c_total", 180, 15.0),
            ("c_total", 1380, 30.0)]
    df = M.with_series(_samples(spark, rows))
    got = {_offset(r.step_ts): r.rate for r in M.rates_at_steps(df, ["series", "metric"], _grid(3600)).collect()}
    assert got[180] == pytest.approx((10 + 5 + 10) / 180)
    assert got[60] == pytest.approx(10 / 60)
    # A window holding one sample gives no rate, so nothing after the gap.
    assert max(got) <= 420


def test_counter_rate_across_hour_boundary(spark):
    rows = [("c_total", 3540, 100.0), ("c_total", 3600, 160.0), ("c_total", 3660, 220.0)]
    df = M.with_series(_samples(spark, rows))
    got = {_offset(r.step_ts): r.rate for r in M.rates_at_steps(df, ["series", "metric"], _grid(7200)).collect()}
    assert got[3660] == pytest.approx(120 / 120)
    assert got[3600] == pytest.approx(60 / 60)


def test_counter_rate_with_a_lookback_of_hours(spark):
    rows = [("c_total", s, float(s)) for s in range(600, 36_000, 4_000)]
    df = M.with_series(_samples(spark, rows))
    grid = M.StepGrid(start=BASE, end=BASE + datetime.timedelta(hours=12), step_s=600, lookback_s=9_000)
    got = {_offset(r.step_ts): r.rate for r in M.rates_at_steps(df, ["series", "metric"], grid).collect()}
    seen = {t: [s for _, s, _ in rows if t - 9_000 < s <= t] for t in range(0, 43_201, 600)}
    # The counter grows by one a second, wherever a window holds two samples.
    assert got == {t: pytest.approx(1.0) for t, inside in seen.items() if len(inside) > 1}


def test_values_at_steps_stale_marker(spark):
    rows = [("g", 30, 1.0), ("g", 90, float("nan")), ("g", 150, 3.0), ("g", 150, 2.0)]
    df = M.with_series(_samples(spark, rows))
    got = {_offset(r.step_ts) // 60: r.value for r in M.values_at_steps(df, ["series"], _grid(600)).collect()}
    assert got[1] == 1.0
    assert 2 not in got  # the newest sample is a stale marker
    assert got[3] == 3.0  # largest value at a repeated instant
    assert got[7] == 3.0 and 8 not in got  # lookback of five minutes


def test_health_reports_unknown_jobs(spark, small_dir):
    rows = {r.job: r for r in monitoring.service_health_status(spark, small_dir).collect()}
    assert set(rows) >= set(monitoring.HEALTH_JOBS)
    for job, r in rows.items():
        assert r.status in ("running", "down", "unknown")
        assert (r.status == "unknown") == (r.series is None)


def test_threshold_bands(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (15.0,), (35.0,)], "v double")
    got = [r.b for r in df.select(M.threshold_band(F.col("v")).alias("b")).collect()]
    assert got == ["green", "green", "red", "red", "red"]
    got = [r.b for r in df.select(M.threshold_band(F.col("v"), M.CONNECTION_STEPS).alias("b")).collect()]
    assert got == ["green", "green", "green", "yellow", "red"]


def test_pivots_agree_with_single_metric_queries(spark, small_dir):
    heap = monitoring.heap_usage_overlay(spark, small_dir)
    steps = monitoring.series_at_steps(spark, small_dir).filter(
        F.col("metric") == "flink_jobmanager_Status_JVM_Memory_Heap_Used")
    assert heap.filter(F.col("heap_used").isNotNull()).count() == steps.count()
    rates = monitoring.postgres_transaction_rates(spark, small_dir)
    single = monitoring.counter_rate(spark, small_dir).filter(
        (F.col("metric") == "pg_stat_database_xact_commit") & F.col("series").contains('datname="sensordata"'))
    assert rates.filter(F.col("commit_rate").isNotNull()).count() == single.count()


def _labels_of(series: str) -> str:
    return series[series.index("{"):]


def _label(series: str, name: str) -> str:
    for part in series[series.index("{") + 1:-1].split(","):
        if part.startswith(name + '="'):
            return part[len(name) + 2:-1]
    return ""


def test_panels_recompose_from_series_at_steps(spark, data_dir):
    steps = {}
    for r in monitoring.series_at_steps(spark, data_dir).collect():
        steps[(r.series, r.step_ts)] = (r.metric, r.value)

    def expected_pivot(metrics, needs=None):
        out = {}
        for (series, t), (metric, value) in steps.items():
            if metric in metrics and (needs is None or needs(series)):
                out.setdefault((_labels_of(series), t), {})[metrics[metric]] = value
        return out

    trio = {"pg_stat_database_tup_inserted": "inserted", "pg_stat_database_tup_updated": "updated",
            "pg_stat_database_tup_deleted": "deleted"}
    exp = expected_pivot(trio, lambda s: _label(s, "datname") == "sensordata")
    got = {(r.labels, r.step_ts): {k: v for k, v in r.asDict().items() if k in trio.values() and v is not None}
           for r in monitoring.postgres_row_changes(spark, data_dir).collect()}
    assert got == exp

    host = {"java_lang_operatingsystem_processcpuload": "cpu_load",
            "java_lang_operatingsystem_freephysicalmemorysize": "free_memory",
            "java_lang_operatingsystem_totalphysicalmemorysize": "total_memory"}
    got = {(r.labels, r.step_ts): {k: v for k, v in r.asDict().items() if k in host.values() and v is not None}
           for r in monitoring.broker_host_resources(spark, data_dir).collect()}
    assert got == expected_pivot(host)

    legends = {
        "kafka_topic_rates": {"kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate": lambda s: _label(s, "topic"),
                              "kafka_server_brokertopicmetrics_bytesoutpersec_oneminuterate": lambda s: _label(s, "topic")},
        "flink_job_panels": {"flink_taskmanager_job_task_numRecordsInPerSecond": lambda s: _label(s, "job_name"),
                             "flink_jobmanager_Status_JVM_CPU_Load": lambda s: monitoring.JVM_CPU_LEGEND},
        "stack_overview_panels": {
            "flink_jobmanager_job_uptime": lambda s: "Job: " + _label(s, "job"),
            "kafka_topic_partitions": lambda s: "Topic: " + _label(s, "topic"),
            "ts_inference_requests_total": lambda s: "Model: " + _label(s, "model_name"),
            "ts_model_load_count": lambda s: "Model: " + _label(s, "model_name")},
    }
    for job, rules in legends.items():
        exp = {(s, t): (m, rules[m](s), v) for (s, t), (m, v) in steps.items() if m in rules}
        got = {(r.series, r.step_ts): (r.metric, r.legend, r.value)
               for r in getattr(monitoring, job)(spark, data_dir).collect()}
        assert got == exp, job


def test_transaction_rates_recompose_from_counter_rate(spark, data_dir):
    pair = {"pg_stat_database_xact_commit": "commit_rate", "pg_stat_database_xact_rollback": "rollback_rate"}
    exp = {}
    for r in monitoring.counter_rate(spark, data_dir).collect():
        if r.metric in pair and _label(r.series, "datname") == "sensordata":
            exp.setdefault((_labels_of(r.series), r.step_ts), {})[pair[r.metric]] = r.rate
    got = {(r.labels, r.step_ts): {k: v for k, v in r.asDict().items() if k in pair.values() and v is not None}
           for r in monitoring.postgres_transaction_rates(spark, data_dir).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k] == pytest.approx(v)


def test_health_recomposes_from_last_values(spark, data_dir):
    last = {r.series: r.value for r in monitoring.series_last_value(spark, data_dir).collect()
            if r.metric == "up"}
    exp = set()
    for job in monitoring.HEALTH_JOBS:
        mine = [(s, v) for s, v in last.items() if _label(s, "job") == job]
        if not mine:
            exp.add((job, None, None, "unknown"))
        for s, v in mine:
            exp.add((job, s, v, "running" if v == 1.0 else "down"))
    got = {(r.job, r.series, r.value, r.status) for r in monitoring.service_health_status(spark, data_dir).collect()}
    assert got == exp


def test_jmx_tiles_recompose_from_relabelled_rows(spark, data_dir):
    newest = {}
    for r in monitoring.relabel_jmx_beans(spark, data_dir).collect():
        if r.value != r.value:
            continue
        key = (r.instance, r.metric, r.label_type, r.label_name)
        if key not in newest or (r.scrape_ts, r.value) > newest[key]:
            newest[key] = (r.scrape_ts, r.value)
    got = {(r.instance, r.metric, r.label_type, r.label_name): (r.scrape_ts, r.value)
           for r in monitoring.jmx_broker_tiles(spark, data_dir).collect()}
    assert got == newest


def test_newest_sample_when_the_lookback_is_no_multiple_of_the_step(spark):
    grid = M.StepGrid(BASE, BASE + datetime.timedelta(minutes=11), step_s=60, lookback_s=100)
    at = [-130, -99, -40, 0, 1, 59, 60, 61, 200, 219, 220, 300, 305, 460, 700, 800]
    samples = _samples(spark, [("m", s, math.nan if s == 305 else float(s)) for s in at])
    got = {_offset(r.step_ts): r.value for r in M.values_at_steps(samples, ["metric"], grid).collect()}
    newest = {t: max((s for s in at if t - 100 < s <= t), default=305) for t in range(0, 720, 60)}
    assert got == {t: s for t, s in newest.items() if s != 305}
