"""Physical plans: shuffles, Python stages, pruning and pushdown are where intended."""

import contextlib
import io

import pytest

from emberflow.plans import climate, detection, incidents, ingest, monitoring, scoring


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _exchanges(plan: str) -> int:
    """Keyed shuffles (a round-robin spread of a narrow input is not counted)."""
    return sum(1 for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line
               and "ReusedExchange" not in line and "RoundRobinPartitioning" not in line)


def test_rule_detection_is_jvm_only_with_one_shuffle(spark, small_dir):
    plan = _plan(detection.detect_fire_risk(spark, small_dir))
    assert "EvalPython" not in plan
    assert _exchanges(plan) == 1
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,raw:string>" in plan


def test_stored_readings_rules_need_no_shuffle(spark, small_dir):
    plan = _plan(detection.rules_over_stored_readings(spark, small_dir))
    assert _exchanges(plan) == 0 and "EvalPython" not in plan


def test_device_summary_combines_before_its_shuffle(spark, small_dir):
    plan = _plan(detection.device_risk_summary(spark, small_dir))
    assert _exchanges(plan) == 2
    assert "partial_count" in plan


def test_ingest_parses_once_per_record(spark, small_dir):
    plan = _plan(ingest.ingest_sensor_messages(spark, small_dir))
    assert plan.count("parseJson(concat([") == 1
    assert _exchanges(plan) == 1


def test_scoring_runs_after_deduplication(spark, small_dir):
    from emberflow.operators import scoring as S
    msgs = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    plan = _plan(scoring.triage_readings(msgs, S.StandInScorer()))
    lines = plan.splitlines()
    python_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    dedup_at = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert python_at < dedup_at  # printed above, so it runs after
    assert "EvalPython" in plan and plan.count("ArrowEvalPython") == 1


def test_metric_filters_reach_the_scan(spark, small_dir):
    plan = _plan(monitoring.counter_rate(spark, small_dir))
    assert "PushedFilters: [In(metric" in plan
    assert "ReadSchema: struct<metric:string,labels:array<struct<name:string,value:string>>,ts:timestamp,value:double>" in plan


def test_records_are_parsed_in_place_unless_told_to_spread(spark, small_dir):
    from emberflow.operators import readings as R
    msgs = spark.read.parquet(f"{small_dir}/sensor_messages.parquet").select(*R.MESSAGE_KEY, "raw")
    in_place = R.distinct_messages(R.classify_messages(R.by_record(msgs)))
    spread = R.distinct_messages(R.classify_messages(R.by_record(msgs, 6)))
    assert _plan(in_place).count("RoundRobinPartitioning") == 0
    assert _plan(spread).count("RoundRobinPartitioning(6)") == 1

    def rows(df):
        return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)

    assert rows(in_place) == rows(spread)


def test_replays_leave_other_records_and_texts_before_the_shuffle(spark, small_dir):
    for job in (scoring.replay_confirmations, scoring.replay_detector_replies, scoring.detector_call_gaps):
        exchanges = [line for line in _plan(job(spark, small_dir)).splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("raw" in line or "original_data" in line for line in exchanges)


def test_resent_texts_are_shuffled_and_joined_as_digests(spark, small_dir):
    lines = _plan(ingest.duplicate_landing_report(spark, small_dir)).splitlines()
    wide = [line for line in lines if any(step in line for step in ("Exchange", "Aggregate", "Join"))]
    assert wide and not any("raw#" in line for line in wide)


def test_range_queries_never_window_a_whole_series(spark, small_dir):
    plan = _plan(monitoring.series_at_steps(spark, small_dir))
    assert "Window" not in plan and "partial_max" in plan
    rates = _plan(monitoring.counter_rate(spark, small_dir))
    window_lines = [line for line in rates.splitlines() if "windowspecdefinition" in line]
    assert window_lines and all("bucket" in line for line in window_lines)


def test_triage_outcomes_join_records_and_calls_where_they_lie(spark, small_dir):
    # Without broadcasting, the join reuses the record-key partitioning of both
    # aggregates: one shuffle each for records, latest calls and the hourly counts.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(scoring.triage_outcome_rates(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "EvalPython" not in plan
    assert _exchanges(plan) == 3


def test_device_silence_needs_one_shuffle_and_two_columns(spark, small_dir):
    plan = _plan(detection.device_silence_report(spark, small_dir))
    assert _exchanges(plan) == 1 and "partial_max" in plan
    assert "ReadSchema: struct<broker_ts:timestamp,raw:string>" in plan


def test_cadence_windows_are_keyed_by_device_and_hour(spark, small_dir):
    plan = _plan(detection.reading_cadence_gaps(spark, small_dir))
    assert "EvalPython" not in plan
    assert "Exchange hashpartitioning(device_id" in plan
    assert "windowspecdefinition(device_id" in plan and "bucket" in plan


def test_alert_runs_aggregate_where_the_device_window_left_them(spark, small_dir):
    lines = _plan(scoring.alert_escalation_runs(spark, small_dir)).splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window [row_number()" in line)
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert window_at < first_exchange  # no shuffle between the window and the run counts


def test_samples_are_reduced_before_they_are_copied_to_steps(spark, small_dir):
    for job in (monitoring.series_at_steps, monitoring.heap_usage_overlay):
        below = _plan(job(spark, small_dir)).split("Generate explode", 1)[1]
        assert "partial_max(struct(ts" in below


def cleaned_readings(spark, data_dir):
    """What location_climate_history writes first."""
    return climate.clean_readings(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("sensor_rows", "placements")))


@pytest.mark.parametrize("job", [
    climate.find_miscalibrated_sensors, cleaned_readings,
    incidents.fire_detections_by_location,
    incidents.location_fire_incidents,
    incidents.fire_incident_dossiers,
])
def test_placements_in_force_are_not_broadcast(spark, small_dir, job):
    # They grow with the assets and the time covered, not only with the log.
    joins = [line for line in _plan(job(spark, small_dir)).splitlines() if "_asset" in line and "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
