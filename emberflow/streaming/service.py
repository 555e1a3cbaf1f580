"""The whole service over topics in files: producer, ingest, rule detection and model triage.

    payloads -> sensor-data -> readings table -> flink-input -> rule detection -> flink-output
                            -> rejects table                 -> model triage   -> model-output

Every arrow is a streaming query with its own checkpoint, and every table and topic takes each row exactly once. A message is forwarded from
the readings table, so only after it is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.operators import ingest as I
from emberflow.operators import readings as R
from emberflow.operators import scoring as S
from emberflow.operators.encode import rule_message, triage_message
from emberflow.operators.fence import filter_computed
from emberflow.plans.scoring import triage_readings
from emberflow.session import checkpoint_root, configure_session
from emberflow.sources.tables import table_path
from emberflow.sources.topics import append_stream, publish, read_topic, read_topic_stream

TOPICS = ("sensor-data", "flink-input", "flink-output", "model-output")
ONCE = {"availableNow": True}


def service_stages(
    payloads: DataFrame, root: str, scorer: S.Scorer, now: Column | None = None, trigger: dict | None = None,
) -> dict[str, Callable[[], StreamingQuery]]:
    """Functions that start the stages, by name and in order.

    ``payloads`` is a stream with ``payload_id``, ``emitted_at``, ``device_no`` and ``payload``. Everything is kept under ``root``: the topics, the tables
    ``readings`` and ``rejects``, and the checkpoints. Started again after any failure, a stage goes on where it stopped. Payload ids number the messages, and
    are the ids of the stored readings.
    """
    spark, trigger = configure_session(payloads.sparkSession), trigger or {"processingTime": "10 seconds"}

    def place(name: str) -> tuple[str, str, dict]:
        return f"{root}/{name}", f"{root}/checkpoints/{name}", trigger

    def produce() -> StreamingQuery:
        stamped = I.stamp_envelope(payloads).select(*I.position_of("payload_id"), "message")
        return publish(stamped, *place("sensor-data"))

    def validated() -> DataFrame:
        return I.validate_messages(read_topic_stream(spark, f"{root}/sensor-data"), now)

    def store() -> StreamingQuery:
        rows = validated().select(*I.STORED_COLUMNS, "raw", "reason")
        return append_stream(filter_computed(rows, F.col("reason").isNull()).drop("reason"), *place("readings"))

    def quarantine() -> StreamingQuery:
        return append_stream(I.rejected_messages(validated()), *place("rejects"))

    def forward() -> StreamingQuery:
        stored = spark.readStream.schema("topic_partition int, msg_offset bigint, raw string").parquet(f"{root}/readings")
        return publish(stored, *place("flink-input"), text="raw")

    def detect() -> StreamingQuery:
        results = R.classify_messages(read_topic_stream(spark, f"{root}/flink-input"))
        return publish(results.withColumn("message", rule_message()), *place("flink-output"))

    def triage() -> StreamingQuery:
        results = triage_readings(read_topic_stream(spark, f"{root}/flink-input"), scorer, deduplicate=False)
        return publish(results.withColumn("message", triage_message()), *place("model-output"))

    return {"produce": produce, "store": store, "quarantine": quarantine, "forward": forward, "detect": detect, "triage": triage}


def payload_stream(spark: SparkSession, path: str) -> DataFrame:
    """Sensor payloads as a stream of the Parquet files in a folder, or of a single file."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    # File streams take a single file only by a pattern; this one matches just the name.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder}/{{{name}}}")


def payloads_through_topics(spark: SparkSession, data_dir: str, scorer: S.Scorer, root: str | None = None) -> DataFrame:
    """Run all payloads there are through the service and return every message of its topics.

    Columns: ``topic``, ``payload_id`` of the payload that the message stems from, and ``message``. With the ``root`` of an earlier run, only payloads in files that
    are new since then are processed.
    """
    configure_session(spark)
    root = root or f"{checkpoint_root(spark)}/service-{uuid.uuid4().hex}"
    payloads = payload_stream(spark, table_path(data_dir, "raw_payloads"))
    for start in service_stages(payloads, root, scorer, trigger=ONCE).values():
        start().awaitTermination()
    return reduce(DataFrame.unionByName, (
        read_topic(spark, f"{root}/{topic}").select(F.lit(topic).alias("topic"), I.row_id(F.col("topic_partition"), F.col("msg_offset")).alias("payload_id"), F.col("raw").alias("message"))
        for topic in TOPICS
    ))
