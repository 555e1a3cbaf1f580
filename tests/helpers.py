"""Shared helpers for comparing job output with plain-Python expectations."""

import math

import pyarrow.parquet as pq


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}
