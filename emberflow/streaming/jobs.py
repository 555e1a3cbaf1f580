"""The detection service as Structured Streaming queries.

The same DataFrame operators as the batch jobs run on streams; only the sinks and the
de-duplication of re-landed records differ.

* Records landed twice are dropped with streaming de-duplication on
  (topic_partition, msg_offset). Without ``dedup_delay`` the state keeps every key
  (exact); with it, keys are forgotten once the broker-time watermark passes them.
* Each query has its own checkpoint under the cluster's shared checkpoint folder
  (``spark.checkpoint.dir``) unless one is given, and every sink writes per batch
  id, so a restart resumes from the last committed batch and repeats nothing.
* Ingest writes the readings table, then the quarantine, then forwards the stored
  messages, in that order inside one micro-batch: a message is forwarded only after
  its row is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.operators import ingest as I
from emberflow.operators import readings as R
from emberflow.operators import scoring as S
from emberflow.operators.encode import rule_message
from emberflow.operators.summaries import detection_counts, stream_throughput
from emberflow.plans.scoring import confirm_hits
from emberflow.session import checkpoint_root, configure_session
from emberflow.sources.streams import write_batch


def _checkpoint(df: DataFrame, name: str, checkpoint: str | None) -> str:
    return checkpoint or f"{checkpoint_root(df.sparkSession)}/{name}"


def distinct_landed(messages: DataFrame, dedup_delay: str | None = None) -> DataFrame:
    """Drop re-landed copies of a record from a stream (or a batch).

    Streams keep de-duplication state per record key only; a batch uses a hash
    ``distinct()``, exact because copies are identical rows.
    """
    if not messages.isStreaming:
        return messages.distinct()
    if dedup_delay is None:
        return messages.dropDuplicates(R.MESSAGE_KEY)
    return messages.withWatermark("broker_ts", dedup_delay).dropDuplicatesWithinWatermark(R.MESSAGE_KEY)


def start_detection(messages: DataFrame, results_path: str, checkpoint: str | None = None,
                    rule: R.RiskRule = R.RiskRule(), dedup_delay: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Rule detection: one result or error record per record, with its published text."""
    configure_session(messages.sparkSession)
    one = distinct_landed(messages.select(*R.MESSAGE_KEY, "broker_ts", "raw"), dedup_delay)
    results = R.classify_messages(one, rule).withColumn("message", rule_message())
    writer = (results.writeStream.format("parquet").option("path", results_path)
              .option("checkpointLocation", _checkpoint(messages, "detection", checkpoint))
              .outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_ingest(messages: DataFrame, table_path: str, rejects_path: str, forward_path: str,
                 checkpoint: str | None = None, now=None, dedup_delay: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Store valid readings, quarantine the rest, then forward the stored messages."""
    configure_session(messages.sparkSession)
    one = distinct_landed(messages.select(*R.MESSAGE_KEY, "broker_ts", "raw"), dedup_delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = I.validate_messages(batch, now).select(
            *I.STORED_COLUMNS, "reason", "raw", "broker_ts").persist()
        try:
            stored = validated.filter(F.col("reason").isNull())
            write_batch(stored.select(*I.STORED_COLUMNS), table_path, batch_id)
            write_batch(validated.filter(F.col("reason").isNotNull()).select(*R.MESSAGE_KEY, "reason", "raw"),
                        rejects_path, batch_id)
            write_batch(stored.select(*R.MESSAGE_KEY, "broker_ts", "raw"), forward_path, batch_id)
        finally:
            validated.unpersist()

    writer = (one.writeStream.foreachBatch(handle)
              .option("checkpointLocation", _checkpoint(messages, "ingest", checkpoint)))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_triage(messages: DataFrame, results_path: str, scorer: S.Scorer,
                 checkpoint: str | None = None, gate: R.AbnormalGate = R.AbnormalGate(),
                 dedup_delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Model triage of a message stream: abnormal readings scored, error records kept,
    each with the text published on the model output topic."""
    from emberflow.operators.encode import triage_message
    from emberflow.plans.scoring import triage_readings

    configure_session(messages.sparkSession)
    one = distinct_landed(messages.select(*R.MESSAGE_KEY, "broker_ts", "raw"), dedup_delay)
    results = triage_readings(one, scorer, gate, deduplicate=False)
    results = results.withColumn("message", triage_message())
    writer = (results.writeStream.format("parquet").option("path", results_path)
              .option("checkpointLocation", _checkpoint(messages, "triage", checkpoint))
              .outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_confirmation(results: DataFrame, alerts_path: str, scorer: S.Scorer,
                       checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Alerts for a stream of rule results: each hit, and each hit the model confirms."""
    configure_session(results.sparkSession)
    alerts = confirm_hits(results, scorer)
    writer = (alerts.writeStream.format("parquet").option("path", alerts_path)
              .option("checkpointLocation", _checkpoint(results, "confirmation", checkpoint))
              .outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_windowed_counts(messages: DataFrame, out_path: str, kind: str = "throughput",
                          checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Per-window counts of a message stream, kept exact for late records.

    ``kind`` 'throughput' counts records and bytes per minute and partition;
    'detections' counts events, error records and fire risks per hour. The query runs
    in update mode without a watermark, so a late record updates its window instead
    of being dropped; each batch's changed windows land under their batch id and
    :func:`emberflow.sources.streams.latest_per_key` folds them to the current counts.
    """
    configure_session(messages.sparkSession)
    one = distinct_landed(messages.select(*R.MESSAGE_KEY, "broker_ts", "raw"))
    if kind == "throughput":
        counts = stream_throughput(one.withColumn("raw_bytes", F.octet_length("raw")))
    elif kind == "detections":
        counts = detection_counts(R.classify_messages(one, keep=("broker_ts",)))
    else:
        raise ValueError(kind)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", _checkpoint(messages, f"counts_{kind}", checkpoint)))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def start_topic_sink(published: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None,
                     value_col: str = "message", trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of JSON texts to a Kafka topic (needs the Kafka connector)."""
    writer = (published.select(F.col(value_col).alias("value")).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", _checkpoint(published, f"topic_{topic}", checkpoint)))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def _ensure_dir(spark, path: str) -> None:
    """Create ``path`` (on any Hadoop file system) so a file stream can start on it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jpath)


def start_alert_chain(messages: DataFrame, base_path: str, scorer: S.Scorer, now=None,
                      trigger: dict | None = None, sequential: bool = False,
                      checkpoint: str | None = None) -> list[StreamingQuery]:
    """Ingest, rule detection on what ingest forwards, and confirmation of the hits.

    Three queries, each with its own checkpoint, connected through tables under
    ``base_path`` (readings, rejects, forwarded, rule_results, alerts), as the service
    connects its stages through topics. Detection only ever sees stored messages.
    With ``sequential`` (for catch-up runs with an ``availableNow`` trigger) each
    stage finishes before the next one starts. ``checkpoint`` is the folder holding
    the three checkpoints (default ``<spark.checkpoint.dir>/alert_chain``).
    """
    from emberflow.sources.streams import MESSAGE_SCHEMA

    spark = messages.sparkSession
    root = base_path.rstrip("/")
    ck = (checkpoint or f"{checkpoint_root(spark)}/alert_chain").rstrip("/")
    for sub in ("forwarded", "rule_results"):
        _ensure_dir(spark, f"{root}/{sub}")

    def detection() -> StreamingQuery:
        forwarded = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{root}/forwarded")
        return start_detection(forwarded, f"{root}/rule_results", f"{ck}/detection", trigger=trigger)

    def confirmation() -> StreamingQuery:
        schema = R.classify_messages(
            spark.createDataFrame([], MESSAGE_SCHEMA)).withColumn("message", F.lit("")).schema
        results = spark.readStream.schema(schema).parquet(f"{root}/rule_results")
        return start_confirmation(results, f"{root}/alerts", scorer, f"{ck}/confirmation", trigger=trigger)

    stages = [
        lambda: start_ingest(messages, f"{root}/readings", f"{root}/rejects", f"{root}/forwarded",
                             f"{ck}/ingest", now=now, trigger=trigger),
        detection,
        confirmation,
    ]
    queries = []
    for start in stages:
        q = start()
        queries.append(q)
        if sequential:
            q.awaitTermination()
    return queries
