"""Folder sources: camera frames and the detector's class dictionary file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.session import configure_session


def read_image_folder(spark: SparkSession, path: str, glob: str = "*.{jpg,jpeg,JPG,JPEG}",
                      recursive: bool = True) -> DataFrame:
    """Image files under ``path`` in the ``image_files`` shape
    (path, modification_time, length, content)."""
    configure_session(spark)
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(path)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def read_class_file(spark: SparkSession, path: str) -> DataFrame:
    """A class dictionary JSON file in the ``class_dictionary`` shape (file_name, doc)."""
    configure_session(spark)
    docs = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    return docs.select(F.regexp_extract("file", "([^/]+)$", 1).alias("file_name"), F.col("value").alias("doc"))
