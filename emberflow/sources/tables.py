"""Reading the service's landed tables.

Every table is a Parquet dataset named after it inside one data folder. Readers
return lazy DataFrames, so the column pruning and filters of each job reach the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root, configure_session

TABLES = (
    "sensor_messages", "sensor_rows", "inference_calls", "metric_samples", "jmx_beans",
    "image_files", "class_dictionary", "legacy_dump", "raw_payloads",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy DataFrame over ``<data_dir>/<name>.parquet``."""
    configure_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a table in the shared checkpoint folder and read it back.

    Cuts the lineage after expensive or side-effecting steps (model calls): a lost
    executor later in the job re-reads the table instead of calling the model again.
    The work starts when this is called. Without a checkpoint folder it fails before
    any of it, since each later action would repeat the calls.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_missing(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` lacks, creating the table if need be. A null key equals a null key."""
    rows.limit(0).write.mode("append").parquet(path)
    there = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*keys).alias("there")
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"there.{k}")) for k in keys]
    rows.alias("new").join(there, same, "left_anti").write.mode("append").parquet(path)
