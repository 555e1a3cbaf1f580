"""Sending refused sensor messages through the service again after repair."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import ingest as I
from emberflow.operators.fence import filter_computed
from emberflow.operators.readings import MEASURES, MESSAGE_KEY, distinct_messages, fire_risk
from emberflow.operators.repair import repair_messages
from emberflow.session import checkpoint_root
from emberflow.sources.tables import append_missing, materialize, read_table
from emberflow.sources.topics import publish

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = ["redrive_rejected_messages"]


def judge_repaired(rejects: DataFrame) -> DataFrame:
    """Repair refused messages and apply the rules of ingest and fire detection to the result.

    Adds ``repaired``, the ``reason`` that ingest gives now (null if it takes the message), the columns of the readings table and ``is_fire_risk``, which are
    null if the message is still refused.
    """
    valid = I.validate_messages(repair_messages(rejects), raw="repaired")
    valid = valid.withColumn("is_fire_risk", fire_risk(*(F.col(m) for m in MEASURES)))
    passed = ["id", "device_id", "timestamp", *MEASURES, "is_fire_risk"]
    return valid.select(*rejects.columns, "repaired", "reason", *(F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in passed))


def redrive_rejected_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair the messages that ingest refused, store those that pass then, and show the fire risks they were hiding.

    Under ``root`` (by default a new folder in the checkpoint folder), repaired readings are appended to the table ``readings`` and the others
    to ``rejects`` with their reason. Messages go from the stored table to the topic ``flink-input``, from which rules detect
    fires. A repeated or resumed run with the same ``root`` adds only what is missing. Returns one row per refused message.
    """
    root = root or f"{checkpoint_root(spark)}/redrive-{uuid.uuid4().hex}"
    landed = I.validate_messages(read_table(spark, data_dir, "sensor_messages").select(*MESSAGE_KEY, "broker_ts", "raw"))
    refused = filter_computed(landed.select(*MESSAGE_KEY, "broker_ts", "raw", "reason"), F.col("reason").isNotNull())
    judged = materialize(judge_repaired(distinct_messages(refused.drop("reason"))), "repaired-messages")
    append_missing(judged.filter("reason is null").select(*I.STORED_COLUMNS, F.col("repaired").alias("raw")), f"{root}/readings", MESSAGE_KEY)
    append_missing(judged.filter("reason is not null").select(*MESSAGE_KEY, "reason", "raw"), f"{root}/rejects", MESSAGE_KEY)
    stored = spark.readStream.schema("topic_partition int, msg_offset bigint, raw string").parquet(f"{root}/readings")
    publish(stored, f"{root}/flink-input", f"{root}/checkpoints/flink-input", {"availableNow": True}, text="raw").awaitTermination()
    return judged.select(*MESSAGE_KEY, "reason", "device_id", "timestamp", *MEASURES, "is_fire_risk")
