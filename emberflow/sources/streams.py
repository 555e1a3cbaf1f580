"""Message streams and the sinks the jobs publish to.

Landed messages have the shape ``(topic_partition, msg_offset, broker_ts, raw)``.
They can be read from Kafka (the readings topic) or from a folder of landed files,
both as a stream; every job accepts either.

Sinks write each micro-batch once: it is written beside the table and then moved to its own
``batch_id=<n>`` folder. A batch replayed after a failure finds that folder and leaves it as it is, so files
that another job is reading never change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from emberflow.session import configure_session

MESSAGE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_ts", TimestampType()),
    StructField("raw", StringType()),
])


def read_landed_stream(spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed records from files arriving in ``path``."""
    configure_session(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream of records of a Kafka topic in the landed shape (needs the Kafka connector)."""
    configure_session(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("raw"),
    )


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``<path>/batch_id=<n>``, unless it is there already.

    The move is atomic on file systems that rename folders at once, as HDFS does. What an interrupted attempt leaves behind
    has a name that readers skip.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    staged, final = (spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}") for name in (
        f"_batch-{batch_id}-{uuid.uuid4().hex}", f"batch_id={batch_id}"
    ))
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    df.write.format(fmt).save(staged.toString())
    if not files.rename(staged, final):
        raise OSError(f"cannot move {staged} to {final}")


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "message") -> None:
    """Publish unkeyed JSON texts to a Kafka topic (batch write; needs the Kafka connector)."""
    (df.select(F.col(value_col).alias("value"))
       .write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic)
       .save())


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by :func:`write_batch` under ``path`` (column ``batch_id`` added)."""
    configure_session(spark)
    return spark.read.parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fold an update-mode changelog to the newest row per key (greatest ``batch_id``)."""
    others = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to a database table, creating it when missing.

    Rows are validated before they get here: one constraint failure aborts a whole
    JDBC batch.
    """
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=properties or {}))
