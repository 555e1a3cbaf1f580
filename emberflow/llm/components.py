"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours likewise. Only minima are gathered per node, so a node with very many
    edges is no burden. Each round is written to the shared folder. Edges with a null end are ignored; nodes without an edge to
    another node don't appear.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    pairs, before = materialize(pairs, "edges"), None
    while True:
        signature = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(big, small))")).first()
        if signature == before:
            return pairs.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(
                pairs.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
            )
        before = signature
        ends = pairs.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
            pairs.select(F.col("small").alias("node"), F.col("big").alias("other"))
        )
        least = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
        larger = ends.filter("other > node").join(least, "node").select(F.col("other").alias("big"), F.col("least").alias("small")).distinct()
        lowest = larger.groupBy("big").agg(F.min("small").alias("least"))
        smaller = larger.join(lowest, "big").select(F.col("small").alias("big"), F.col("least").alias("small")).filter("big <> small")
        pairs = materialize(smaller.unionByName(lowest.withColumnRenamed("least", "small")).distinct(), "edges")
