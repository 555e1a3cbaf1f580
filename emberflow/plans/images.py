"""Camera image jobs: detector requests, bulk scoring and labelled detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import images as G
from emberflow.sources.tables import read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = [
    "class_dictionary_rows",
    "image_requests",
    "detect_image_objects",
]


def class_dictionary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's class dictionary as a lookup table from class index to name."""
    names = G.class_names(read_table(spark, data_dir, "class_dictionary"))
    return names.select("class_id", "name")


def image_requests(spark: SparkSession, data_dir: str, extensions=G.DEFAULT_EXTENSIONS,
                   threshold: float = G.DEFAULT_THRESHOLD) -> DataFrame:
    """One detector request per camera image, with the image as base64 and the threshold."""
    files = read_table(spark, data_dir, "image_files").select("path", "length", "content")
    return G.detector_requests(files, extensions, threshold)


def detect_image_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded detector replies turned into one labelled, formatted row per box."""
    calls = read_table(spark, data_dir, "inference_calls").filter(
        (F.col("model") == "vlm_model") & (F.col("status") == 200) & F.col("image_path").isNotNull()
    ).select("call_id", "image_path", "reply")
    paths = read_table(spark, data_dir, "image_files").select(F.col("path").alias("image_path"))
    known = calls.join(paths, "image_path", "left_semi")
    names = G.class_names(read_table(spark, data_dir, "class_dictionary"))
    return G.label_boxes(G.reply_boxes(known), names)


def score_images(spark: SparkSession, data_dir: str, detector) -> DataFrame:
    """Run the image detector over every camera frame in bulk: the raw reply and the
    boxes it found, ``[xmin, ymin, xmax, ymax, score, cls]`` each, per image."""
    reqs = image_requests(spark, data_dir)
    scored = G.run_detector(reqs, detector)
    boxes = F.try_element_at(F.from_json(F.col("reply"), "array<array<array<double>>>"), F.lit(1))
    return scored.select("path", "reply", boxes.alias("boxes"),
                         F.coalesce(F.size(boxes), F.lit(0)).alias("box_count"))


# Reference SQL (DuckDB) stating what jobs of this module return.
IMAGE_REQUESTS_SQL = """
SELECT path, length, '{"data":["' || to_base64(content) || '"],"threshold":0.25}' AS request
FROM image_files
WHERE lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg'
"""


# Reference SQL (DuckDB) stating what jobs of this module return.
CLASS_DICTIONARY_ROWS_SQL = """
WITH d AS (SELECT doc FROM class_dictionary WHERE file_name = 'index_to_name.json'),
k AS (SELECT doc, unnest(json_keys(doc)) AS key FROM d)
SELECT CAST(key AS INTEGER) AS class_id, json_extract_string(doc, '$."' || key || '"') AS name
FROM k WHERE regexp_full_match(key, '0|-?[1-9][0-9]*')
"""
