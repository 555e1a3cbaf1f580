"""Strict JSON reading and Python-style number conversion, on hand-built texts."""

import math

import pytest
from pyspark.sql import functions as F

from emberflow.functions.jsontext import float_of_text, json_kind_of_text, parse_exact
from emberflow.functions.timefmt import parse_reading_time
from emberflow.session import configure_session

# Texts made up for the test: valid values, trailing junk, byte-order mark, quotes.
TEXTS = [
    ('{"a":1}', "object"),
    (' \t{"a":1}\r\n', "object"),
    ('{"a":1} extra', None),
    ('{"a":1}}', None),
    ('{"a":1}]', None),
    ('{"a":1}, {"b":2}', None),
    ("﻿{\"a\":1}", None),
    ("{'a':1}", None),
    ('{"a":', None),
    ("", None),
    ("   ", None),
    (None, None),
    ("[1]", "array"),
    ("[]", "array"),
    ("42", "number"),
    ('"x"', "string"),
    ("null", "null"),
    ("false", "boolean"),
    ("1][2", None),
    ('{"a":1}\xa0', None),
]


def test_parse_exact_kinds(spark):
    configure_session(spark)
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "raw string")
    v = parse_exact(F.col("raw"))
    got = [r.k for r in df.select(json_kind_of_text(F.col("raw"), v).alias("k")).collect()]
    assert got == [k for _, k in TEXTS]


def test_repeated_key_keeps_last(spark):
    configure_session(spark)
    df = spark.createDataFrame([('{"smoke":0.9,"smoke":0.1}',)], "raw string")
    val = df.select(F.try_variant_get(parse_exact(F.col("raw")), "$.smoke", "double").alias("s")).first().s
    assert val == 0.1


NUMBERS = [" 36.5 ", "1_0", "1__0", "1e5", ".5", "5.", "+3", "-inf", "Infinity", "nAn", "1d",
           "0x1p3", "", "abc", "1.2.3", " 7 ", "1e400", "-0.0"]


def _py_float(s):
    try:
        return float(s)
    except ValueError:
        return None


@pytest.mark.parametrize("text", NUMBERS)
def test_float_of_text_matches_python(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(float_of_text(F.col("t")).alias("x")).first().x
    exp = _py_float(text)
    if exp is None:
        assert got is None
    elif math.isnan(exp):
        assert math.isnan(got)
    else:
        assert got == exp


TIMES = [
    ("2024-01-01 00:00:00", True), ("2024-1-1 0:5:4", True), ("2024-01- 5 01:02:03", True),
    ("2024-01-01  01:02:03", True), ("2024-01-01T01:02:03", False), ("2024-01-01 01:02:03.5", False),
    ("2024-02-30 01:02:03", False), ("2024-01-01 01:02:60", False), ("", False), ("yesterday", False),
    ("2024-01-01 01:02:03 ", False), ("0000-01-01 00:00:00", False), ("2024-13-01 00:00:00", False),
]


@pytest.mark.parametrize("text,ok", TIMES)
def test_reading_time(spark, text, ok):
    from datetime import datetime
    got = spark.createDataFrame([(text,)], "t string").select(parse_reading_time(F.col("t")).alias("x")).first().x
    try:
        exp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        exp = None
    assert (got is not None) == ok
    assert got == exp
