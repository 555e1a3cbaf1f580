"""Streaming runs give the batch results, and a restart repeats nothing."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberflow.operators import readings as R
from emberflow.operators.scoring import StandInScorer
from emberflow.plans import detection, ingest, monitoring, scoring
from emberflow.sources.streams import MESSAGE_SCHEMA, latest_per_key, read_batches, read_landed_stream, write_batch
from emberflow.streaming import jobs

ONCE = {"availableNow": True}
NOW = datetime.datetime(2024, 2, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def landing(small_dir):
    """The landed messages split over several files, arriving as a stream."""
    root = tempfile.mkdtemp(prefix="emberflow-stream-")
    src = os.path.join(root, "landing")
    os.makedirs(src)
    table = pq.read_table(os.path.join(small_dir, "sensor_messages.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
    return root


def _cell(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols):
    return sorted((tuple(_cell(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_detection_stream_equals_batch(spark, small_dir, landing):
    stream = read_landed_stream(spark, os.path.join(landing, "landing"), max_files_per_trigger=1)
    out, ck = os.path.join(landing, "results"), os.path.join(landing, "ck-detect")
    _run(jobs.start_detection(stream, out, ck, trigger=ONCE))
    cols = R.RULE_RESULT_COLUMNS
    streamed = spark.read.parquet(out)
    batch = detection.detect_fire_risk(spark, small_dir)
    assert _rows(streamed, cols) == _rows(batch, cols)
    # A restart with nothing new adds nothing.
    _run(jobs.start_detection(read_landed_stream(spark, os.path.join(landing, "landing")), out, ck, trigger=ONCE))
    assert spark.read.parquet(out).count() == batch.count()


def test_confirmation_stream_equals_batch(spark, small_dir, landing):
    results = os.path.join(landing, "rule-results")
    detection.detect_fire_risk(spark, small_dir).write.parquet(results)
    schema = spark.read.parquet(results).schema
    stream = spark.readStream.schema(schema).parquet(results)
    out = os.path.join(landing, "alerts")
    _run(jobs.start_confirmation(stream, out, StandInScorer(), checkpoint=os.path.join(landing, "ck-confirm"), trigger=ONCE))
    cols = ["topic_partition", "msg_offset", "stage", "device_id", "level"]
    assert _rows(spark.read.parquet(out), cols) == _rows(scoring.confirm_fire_alerts(spark, small_dir, StandInScorer()), cols)


def test_ingest_stream_stores_then_forwards(spark, small_dir, landing):
    stream = read_landed_stream(spark, os.path.join(landing, "landing"), max_files_per_trigger=1)
    table, rejects, forward = (os.path.join(landing, n) for n in ("readings", "rejects", "forwarded"))
    ck = os.path.join(landing, "ck-ingest")
    now = F.lit(NOW).cast("timestamp_ntz")
    _run(jobs.start_ingest(stream, table, rejects, forward, ck, now=now, trigger=ONCE))
    cols = ["topic_partition", "msg_offset", "id", "device_id", "timestamp", "temperature", "humidity", "smoke"]
    stored = read_batches(spark, table)
    assert _rows(stored, cols) == _rows(ingest.ingest_sensor_messages(spark, small_dir, now=NOW), cols)
    assert _rows(read_batches(spark, rejects), ["topic_partition", "msg_offset", "reason"]) == \
        _rows(ingest.ingest_rejects(spark, small_dir), ["topic_partition", "msg_offset", "reason"])
    forwarded = read_batches(spark, forward)
    assert _rows(forwarded, R.MESSAGE_KEY) == _rows(stored, R.MESSAGE_KEY)
    _run(jobs.start_ingest(read_landed_stream(spark, os.path.join(landing, "landing")), table, rejects, forward,
                           ck, now=now, trigger=ONCE))
    assert read_batches(spark, table).count() == stored.count()

    # Rule detection downstream sees only what ingest forwarded.
    fwd_stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(forward)
    out = os.path.join(landing, "chain-results")
    _run(jobs.start_detection(fwd_stream, out, os.path.join(landing, "ck-chain"), trigger=ONCE))
    chain = scoring.fire_alert_chain(spark, small_dir, StandInScorer(), now=NOW)
    got = spark.read.parquet(out).select(*R.MESSAGE_KEY, F.col("timestamp").alias("rule_timestamp"),
                                         "is_fire_risk", "alert_level")
    assert _rows(got, got.columns) == _rows(chain, got.columns)


@pytest.mark.parametrize("kind", ["throughput", "detections"])
def test_windowed_counts_keep_late_records(spark, small_dir, landing, kind):
    stream = read_landed_stream(spark, os.path.join(landing, "landing"), max_files_per_trigger=1)
    out = os.path.join(landing, f"counts-{kind}")
    _run(jobs.start_windowed_counts(stream, out, kind, os.path.join(landing, f"ck-{kind}"), trigger=ONCE))
    if kind == "throughput":
        keys = ["window_start", "topic_partition"]
        batch = monitoring.stream_throughput(spark, small_dir)
    else:
        keys = ["window_start"]
        batch = detection.detection_counts_per_window(spark, small_dir)
    folded = latest_per_key(read_batches(spark, out), keys)
    assert _rows(folded, batch.columns) == _rows(batch, batch.columns)


def test_alert_chain_end_to_end(spark, small_dir, landing):
    base = os.path.join(landing, "chain")
    stream = read_landed_stream(spark, os.path.join(landing, "landing"), max_files_per_trigger=2)
    now = F.lit(NOW).cast("timestamp_ntz")
    for q in jobs.start_alert_chain(stream, base, StandInScorer(), now=now, trigger=ONCE, sequential=True,
                                    checkpoint=os.path.join(landing, "ck-chain-all")):
        _run(q)
    chain = scoring.fire_alert_chain(spark, small_dir, StandInScorer(), now=NOW)
    confirmed = spark.read.parquet(os.path.join(base, "alerts")).filter(F.col("stage") == "confirmed")
    assert _rows(confirmed, ["topic_partition", "msg_offset", "level"]) == _rows(
        chain.filter(F.col("confirmed_level").isNotNull()), ["topic_partition", "msg_offset", "confirmed_level"])
    assert read_batches(spark, os.path.join(base, "readings")).count() == chain.count()


def test_triage_stream_equals_batch(spark, small_dir, landing):
    stream = read_landed_stream(spark, os.path.join(landing, "landing"), max_files_per_trigger=1)
    out = os.path.join(landing, "triage")
    _run(jobs.start_triage(stream, out, StandInScorer(), checkpoint=os.path.join(landing, "ck-triage"), trigger=ONCE))
    cols = ["topic_partition", "msg_offset", "alert_level", "model_failed", "model_prediction", "error"]
    assert _rows(spark.read.parquet(out), cols) == _rows(scoring.triage_abnormal_readings(spark, small_dir, StandInScorer()), cols)


def test_restart_resumes_and_stores_each_record_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="emberflow-resume-")
    src = os.path.join(root, "landing")
    os.makedirs(src)
    table = pq.read_table(os.path.join(small_dir, "sensor_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
    paths = [os.path.join(root, n) for n in ("readings", "rejects", "forwarded")]
    ck = os.path.join(root, "ck")
    now = F.lit(NOW).cast("timestamp_ntz")
    _run(jobs.start_ingest(read_landed_stream(spark, src), *paths, ck, now=now, trigger=ONCE))
    first = read_batches(spark, paths[0]).count()
    # More records land after the stop, together with copies of records already stored.
    pq.write_table(table.slice(half), os.path.join(src, "b.parquet"))
    pq.write_table(table.slice(0, 50), os.path.join(src, "c-relanded.parquet"))
    _run(jobs.start_ingest(read_landed_stream(spark, src), *paths, ck, now=now, trigger=ONCE))
    stored = read_batches(spark, paths[0])
    assert stored.count() > first
    assert stored.count() == stored.select(*R.MESSAGE_KEY).distinct().count()
    assert stored.count() == ingest.ingest_sensor_messages(spark, small_dir, now=NOW).count()


def test_replayed_batch_leaves_planned_files_alone(spark, landing):
    table = os.path.join(landing, "once")
    write_batch(spark.range(100), table, 0)
    planned = spark.read.parquet(table)
    files = planned.inputFiles()
    write_batch(spark.range(100), table, 0)
    write_batch(spark.range(5), table, 1)
    assert planned.count() == 100
    assert set(files) < set(spark.read.parquet(table).inputFiles())
    assert read_batches(spark, table).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 100), (1, 5)]


def test_copies_within_the_delay_are_dropped(spark, landing):
    # Records made up for the test: a copy in the same file, one in a later file, and late ones that are new.
    folder = os.path.join(landing, "copies")
    start = datetime.datetime(2024, 1, 1, 12)
    for minutes in ([0, 0, 1], [1, 2, 0], [30, 2, 31], [31, 30]):
        rows = [(0, m, start + datetime.timedelta(minutes=m), "{}") for m in minutes]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream = read_landed_stream(spark, folder, max_files_per_trigger=1)
    out = os.path.join(landing, "copies-out")
    _run(jobs.start_detection(stream, out, os.path.join(landing, "ck-copies"), dedup_delay="1 hour", trigger=ONCE))
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [0, 1, 2, 30, 31]
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
