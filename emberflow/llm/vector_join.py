"""All pairs of vectors within an angle, by a metric range join.

A few vectors serve as pivots, and each vector belongs to the cell of its nearest pivot. A link can only cross the
boundary of two cells if both ends are within the range of it, so a vector is copied to just those cells whose
boundary it is near to (by the triangle inequality). Then each cell finds all links of its own vectors by itself.

A cell is cut into blocks of its own vectors, and all candidates stream past each block. Links are counted
and merged into groups on the spot; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.components import connected_components
from emberflow.sources.tables import materialize

BLOCK = 8192
MOST_PIVOTS = 256
_CHUNK = 512
_DOUBT = 1e-4  # products of single precision are that close


def _units(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``unit`` (its direction in doubles, or null where there is none)."""
    size = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0

    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        def scaled(x: np.ndarray | None) -> bytes | None:
            if x is None or not len(x):
                return None
            x = np.asarray(x, np.float64)  # a null component becomes NaN
            top = np.abs(x).max()
            if not np.isfinite(top) or top == 0:
                return None
            out = np.zeros(size)
            out[: len(x)] = x / top
            return (out / np.sqrt(out @ out) + 0.0).tobytes()

        return column.map(scaled, na_action=None).astype(object)

    return vectors.select(F.col(id_col).alias("vec_id"), unit(F.col(vector_col)).alias("unit"))


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold`` (above 0), in double precision.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable
    by links, itself included) and ``kept`` (whether that is its own id). Vectors that are null, empty or zero, or hold a null or
    non-finite component, and rows with a null id, link with nothing. Shorter vectors count as filled up with zeros.
    """
    rows = materialize(_units(vectors, id_col, vector_col), "units")
    linked = rows.filter("unit is not null and vec_id is not null")
    # Vectors of one direction are compared once.
    classes = materialize(linked.groupBy("unit").agg(F.min("vec_id").alias("a"), F.count("*").alias("n")), "directions")
    total = classes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    n_pivots = min(MOST_PIVOTS, -(-total // BLOCK))
    pivots = [np.frombuffer(r.unit) for r in classes.orderBy(F.xxhash64("unit")).limit(n_pivots).collect()]
    table = np.array(pivots).reshape(n_pivots, -1)
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        between = np.sqrt(np.maximum(0, 2 - 2 * table @ table.T))
        for batch in batches:
            x = np.frombuffer(b"".join(batch["unit"]), np.float64).reshape(len(batch), -1)
            near = x @ table.T
            home = near.argmax(axis=1)
            # (d(x, p)^2 - d(x, home)^2) / 2 is this difference; divided by d(p, home), the distance to the boundary.
            beyond = near[np.arange(len(x)), home][:, None] - near
            cells = beyond <= reach * between[home] + 1e-9
            yield batch.assign(home=home, cells=[np.flatnonzero(c) for c in cells])

    dealt = materialize(classes.mapInPandas(deal, "unit binary, a bigint, n bigint, home int, cells array<int>"), "cells")
    blocks = dealt.groupBy("home").agg(F.ceil(F.count("*") / F.lit(float(BLOCK))).cast("int").alias("blocks"))
    own = dealt.join(F.broadcast(blocks), "home").select(  # one row per pivot
        F.col("home").alias("cell"), F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("block"), F.lit(0).alias("role"), "a", "n", "unit"
    )
    others = dealt.withColumn("cell", F.explode("cells")).join(
        F.broadcast(blocks.withColumnRenamed("home", "cell")), "cell"
    ).select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "a", "n", "unit")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows (a, n, null): links of a; rows (a, null, b): a and b are connected."""
        key, mine = None, []
        for batch in batches:
            for now, part in batch.groupby(["cell", "block"], sort=False):
                if now != key:
                    if mine and isinstance(mine, _Block):
                        yield mine.counts()
                    key, mine = now, []
                if (own_part := part[part["role"] == 0]).size:
                    mine.append(own_part)
                part = part[part["role"] == 1]
                if len(part) and isinstance(mine, list):
                    if not mine:
                        continue  # a block that no vector fell into
                    mine = _Block(pd.concat(mine), threshold)
                for begin in range(0, len(part), _CHUNK):
                    yield mine.meet(part.iloc[begin : begin + _CHUNK])
        if isinstance(mine, _Block):
            yield mine.counts()

    placed = own.unionByName(others).repartition("cell", "block").sortWithinPartitions("cell", "block", "role")
    found = materialize(placed.mapInPandas(link, "a bigint, n bigint, b bigint"), "vector-links")
    groups = connected_components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "a")
    per_class = classes.select("unit", "a").join(found.filter("b is null").select("a", "n"), "a").join(groups, "a", "left")
    out = rows.join(per_class.select("unit", F.col("n").alias("_links"), F.coalesce("component", "a").alias("_least")), "unit", "left")
    least = F.when(F.col("vec_id").isNotNull(), F.coalesce("_least", "vec_id"))
    links = F.when(F.col("vec_id").isNotNull(), F.col("_links"))
    return out.select(
        "vec_id", F.coalesce(links, F.lit(0)).cast("bigint").alias("n_links"), least.alias("component_id"),
        F.coalesce(least == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


class _Block:
    """Own vectors of one block, and what is known of their links."""

    def __init__(self, rows: pd.DataFrame, threshold: float) -> None:
        self.threshold = threshold
        self.ids = rows["a"].to_numpy()
        self.unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        self.single = self.unit.astype(np.float32)
        self.links = rows["n"].to_numpy() * 0 - 1  # a vector meets itself once
        self.least = self.ids.copy()

    def meet(self, rows: pd.DataFrame) -> pd.DataFrame:
        ids, n = rows["a"].to_numpy(), rows["n"].to_numpy()
        unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        close = self.single @ unit.astype(np.float32).T
        i, j = np.nonzero(close >= self.threshold - _DOUBT)
        doubt = np.flatnonzero(close[i, j] < self.threshold + _DOUBT)
        wrong = np.einsum("ij,ij->i", self.unit[i[doubt]], unit[j[doubt]]) < self.threshold
        i, j = np.delete(i, doubt[wrong]), np.delete(j, doubt[wrong])
        np.add.at(self.links, i, n[j])
        before, least = self.least.copy(), ids.copy()
        while True:  # the smallest id spreads over the links of this chunk
            last = self.least.copy()
            np.minimum.at(least, j, self.least[i])
            np.minimum.at(self.least, i, least[j])
            if (self.least == last).all():
                break
        changed, other = self.least != before, least != ids
        a = np.concatenate([self.ids[changed], before[changed], ids[other]])
        b = np.concatenate([self.least[changed], self.least[changed], least[other]])
        return pd.DataFrame({"a": a, "n": pd.array([None] * len(a), "Int64"), "b": b})

    def counts(self) -> pd.DataFrame:
        return pd.DataFrame({"a": self.ids, "n": self.links, "b": pd.array([None] * len(self.ids), "Int64")})
