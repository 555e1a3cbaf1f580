"""Topics kept in files, for runs without a message broker.

A topic is a folder that streams append messages to. Spark's file sink commits the files of each batch to a log in the folder, and readers, batch or
stream, take only committed files. So a message is published exactly once, also when its batch is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.session import configure_session
from emberflow.sources.streams import MESSAGE_SCHEMA


def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append a stream of rows to the table at ``path``, each exactly once for one ``checkpoint``."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**trigger).start()


def publish(messages: DataFrame, topic: str, checkpoint: str, trigger: dict, text: str = "message") -> StreamingQuery:
    """Publish the column ``text`` of a stream to a topic under the position of the record it stems from."""
    rows = messages.select("topic_partition", "msg_offset", F.current_timestamp().alias("broker_ts"), F.col(text).alias("raw"))
    return append_stream(rows, topic, checkpoint, trigger)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """All messages published to a topic so far."""
    configure_session(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic)


def read_topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a topic as a stream, from the first one on."""
    configure_session(spark)
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic)
