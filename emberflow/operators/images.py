"""Camera frames: detector requests, the class dictionary and labelled detections.

A detector request carries the image as one-line base64 and the score threshold.
A detector reply is ``[[[xmin, ymin, xmax, ymax, score, cls], ...], ...]``, one list
of boxes per image sent; requests carry one image, so the boxes are the first list.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.jsontext import text_of_value, value_kind, with_exact_json

# The UDFs below travel to executors by value, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_EXTENSIONS = ("jpg", "jpeg")
DEFAULT_THRESHOLD = 0.25
BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax", "score", "cls")
CLASS_FILE = "index_to_name.json"


def has_extension(path: Column, extensions=DEFAULT_EXTENSIONS) -> Column:
    """Path ends in '.' plus one of ``extensions``, any letter case."""
    low = F.lower(path)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | low.endswith("." + ext.lower())
    return cond


def base64_text(content: Column) -> Column:
    """Standard padded base64 on one line (Spark breaks lines every 76 characters)."""
    return F.regexp_replace(F.base64(content), "[\\r\\n]", "")


def detector_requests(files: DataFrame, extensions=DEFAULT_EXTENSIONS,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One request ``{"data": [base64], "threshold": t}`` per image file."""
    picked = files.filter(has_extension(F.col("path"), extensions))
    request = F.to_json(F.struct(F.array(base64_text(F.col("content"))).alias("data"),
                                 F.lit(float(threshold)).alias("threshold")))
    return picked.select("path", "length", request.alias("request"))


def class_names(docs: DataFrame, file_name: str = CLASS_FILE) -> DataFrame:
    """Class dictionary rows ``(class_key, class_id, name)`` from the dictionary file.

    The file is one JSON object from class index text to name; keys that are not
    integers in plain decimal form (no sign +, no leading zeros) are dropped, a repeated
    key keeps its last value, and a number outside 32 bits is an error.
    """
    doc = with_exact_json(docs.filter(F.col("file_name") == file_name), "doc", "v").select("v")
    entries = doc.select(F.explode(F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("k", "val"))
    decimal = F.col("k").rlike("^(0|-?[1-9][0-9]*)$")
    return entries.filter(decimal).select(
        F.col("k").alias("class_key"),
        F.coalesce(F.col("k").try_cast("int"), F.raise_error(F.concat(F.lit("class index outside 32 bits: "), "k")).cast("int"))
        .alias("class_id"),
        text_of_value(F.col("val")).alias("name"),
    )


def reply_boxes(calls: DataFrame) -> DataFrame:
    """One row per well-formed box of the first image of each reply.

    A box is a list of exactly six numbers; other elements give no row.
    """
    parsed = with_exact_json(calls.select("call_id", "image_path", "reply"), "reply", "reply_json")
    first = F.try_variant_get(F.col("reply_json"), "$[0]", "array<variant>")
    exploded = parsed.select("call_id", "image_path", F.posexplode(first).alias("pos", "box"))
    box = F.col("box")
    items = F.try_variant_get(box, "$", "array<variant>")
    numeric = F.lit(True)
    for i in range(len(BOX_FIELDS)):
        numeric = numeric & (value_kind(F.variant_get(box, f"$[{i}]", "variant")) == "number")
    well_formed = (F.array_size(items) == len(BOX_FIELDS)) & numeric
    vals = {name: F.try_variant_get(box, f"$[{i}]", "double") for i, name in enumerate(BOX_FIELDS)}
    return exploded.filter(F.coalesce(well_formed, F.lit(False))).select(
        "call_id", "image_path", F.col("pos").cast("int").alias("pos"),
        *[vals[n].alias(n) for n in BOX_FIELDS[:5]],
        vals["cls"].try_cast("int").alias("cls_id"),
    )


def one_decimal(x: Column) -> Column:
    """``x`` correctly rounded to one decimal, without digit grouping."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def detection_report(label: Column) -> Column:
    """``label: P% at [xmin,ymin-xmax,ymax]`` with P = score x 100, one decimal each."""
    return F.when(label.isNotNull(), F.concat(
        label, F.lit(": "), one_decimal(F.col("score") * 100.0), F.lit("% at ["),
        one_decimal(F.col("xmin")), F.lit(","), one_decimal(F.col("ymin")), F.lit("-"),
        one_decimal(F.col("xmax")), F.lit(","), one_decimal(F.col("ymax")), F.lit("]"),
    ))


def label_boxes(boxes: DataFrame, names: DataFrame) -> DataFrame:
    """Attach class names (null for classes outside the dictionary) and the report.

    The dictionary is a small lookup table; Spark's size estimate decides whether it is
    broadcast.
    """
    keyed = boxes.withColumn("class_key", F.col("cls_id").cast("string"))
    joined = keyed.join(names.select("class_key", F.col("name").alias("label")), "class_key", "left")
    return joined.select(
        "call_id", "image_path", "pos", *BOX_FIELDS[:5], "cls_id", "label",
        detection_report(F.col("label")).alias("report"),
    )


def run_detector(requests: DataFrame, detector) -> DataFrame:
    """Score each request with ``detector`` (request text -> reply text) on the executors."""

    @F.pandas_udf("string")
    def _detect(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            try:
                out.append(None if t is None else detector(t))
            except Exception:
                out.append(None)
        return pd.Series(out, index=texts.index, dtype=object)

    return requests.withColumn("reply", _detect.asNondeterministic()(F.col("request")))
