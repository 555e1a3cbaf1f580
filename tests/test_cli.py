"""The command line runs a named job and writes its result."""

import os
import tempfile

import pytest

from emberflow.__main__ import JOBS, main


def test_every_job_is_listed():
    assert {"detect_fire_risk", "ingest_sensor_messages", "counter_rate", "detect_image_objects"} <= set(JOBS)
    assert len(JOBS) >= 50


def test_runs_a_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="emberflow-cli-"), "rules")
    assert main(["rules_over_stored_readings", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/sensor_rows.parquet").count()


@pytest.mark.parametrize("job", ["triage_abnormal_readings", "triage_result_messages", "confirm_fire_alerts", "fire_alert_chain", "recover_unanswered_hits"])
def test_jobs_that_ask_a_model_need_one(small_dir, capsys, job):
    with pytest.raises(SystemExit):
        main([job, small_dir, "unused"])
    assert "--scorer" in capsys.readouterr().err
