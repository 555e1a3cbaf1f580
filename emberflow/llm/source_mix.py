"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's documents all get the same expected number of copies, target / size. Its whole part is certain; the
fraction is rounded by the pivotal method: two documents meet, and a random amount of expected words moves from one to
the other until one of them is certainly in or certainly out. So every document keeps its expectation, while the
source's total stays put. Documents meet in groups of about 64; each group leaves one undecided document, and these
meet again, level by level, until one per source is left.

Everything is column expressions; a random choice is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import sparing
from emberflow.sources.tables import materialize

GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per ``source``: ``documents``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order (null last) take ``weights`` in turn and share
    ``share`` times all sizes. A target stops at ``most`` times its source's size, and the rest
    is shared anew among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    limit = F.col("source_size") * F.lit(float(most))
    rows = totals.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", F.col("limit") / F.col("weight"))
    # Sources reach their limits in the order of limit / weight. With all before one at their limits, the
    # others' common level follows; it holds from the first source on that it doesn't fill.
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    common = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("common", common).withColumn("place", F.row_number().over(order))
    found = F.min(F.when(F.col("common") <= F.col("level"), F.struct("place", "common"))).over(every)["common"]
    target = F.least(F.col("limit"), F.coalesce(found, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "documents", "source_size", target.alias("target"))


def _chance(*what) -> Column:
    """Uniform in [0, 1), from a hash."""
    return F.pmod(F.xxhash64(*what), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _meet(state: Column, other: Column) -> Column:
    """Two undecided documents meet; one is settled with 0 or 1 more copies, one stays undecided."""
    held = state["held"]
    held_room, other_room = held["size"] - held["mass"], other["size"] - other["mass"]
    into_held, into_other = F.least(held_room, other["mass"]), F.least(held["mass"], other_room)
    grows = other["chance"] * (into_held + into_other) < into_other
    # Who is settled: the held one when it is full or empty, else the other.
    held_ends = F.when(grows, held_room <= other["mass"]).otherwise(held["mass"] <= other_room)
    more = F.when(held_ends, grows).otherwise(~grows).cast("int")
    settled, stays = (F.when(held_ends, a).otherwise(b) for a, b in ((held, other), (other, held)))
    mass = held["mass"] + other["mass"] - more * settled["size"]
    return F.struct(
        stays.withField("mass", mass).alias("held"),
        F.concat(state["settled"], F.array(settled.withField("mass", more.cast("double")))).alias("settled"),
    )


def copies_by_document(sizes: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``sizes`` (``doc_id``, ``row_hash``, ``source``, ``size``).

    Adds ``source_size`` and ``target`` of the row's source and ``copies`` (bigint). Equal rows may get different
    numbers of copies. A row of size 0 counts nothing and is rounded by itself.
    """
    targets = source_targets(sizes, weights, share, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        "doc_id", "row_hash", "a.source", F.col("size").cast("double").alias("size"), "documents",
        "source_size", "target", F.floor(expected).alias("whole"), (F.col("size") * (expected - F.floor(expected))).alias("mass"),
        _chance("doc_id", "row_hash", F.lit(seed)).alias("chance"),
    )
    payload = [c for c in rows.columns]
    alone = (F.col("size") == 0) | (F.col("mass") <= 0)
    level, done = 0, []
    rows = materialize(rows.withColumn("settled", alone), "mix-sizes")
    done.append(rows.filter("settled").withColumn("mass", F.lit(0.0)))
    rest = rows.filter("not settled")
    most_documents = rest.agg(F.max("documents")).first()[0] or 0
    while most_documents:
        groups = F.ceil(F.col("documents") / F.lit(float(GROUP ** (level + 1))))
        item = F.struct(*(F.col(c) for c in payload))
        chance = _chance("doc_id", "row_hash", F.lit(seed + level + 1))
        gathered = rest.withColumn("chance", chance).withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "row_hash", F.lit(-1 - level)), groups)
        ).groupBy("source", "group").agg(F.sort_array(F.collect_list(F.struct(F.col("chance").alias("at"), item.alias("item")))).alias("items"))
        items = F.transform("items", lambda x: x["item"])
        start = F.struct(items[0].alias("held"), F.slice(items, 1, 0).alias("settled"))
        met = gathered.select(F.aggregate(F.slice(items, 2, F.size(items)), start, _meet).alias("met"))
        both = met.select(F.explode(F.concat(
            F.transform("met.settled", lambda x: F.struct(x.alias("row"), F.lit(True).alias("settled"))),
            F.array(F.struct(F.col("met.held").alias("row"), F.lit(False).alias("settled"))),
        )).alias("x")).select("x.row.*", "x.settled")
        rows = materialize(both, f"mix-level-{level}")
        done.append(rows.filter("settled"))
        rest, level = rows.filter("not settled"), level + 1
        if GROUP**level >= most_documents:
            break
    last = F.when(F.col("size") > 0, (F.col("chance") * F.col("size") < F.col("mass")).cast("double")).otherwise(0.0)
    done.append(rest.withColumn("mass", last) if level else rest)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(
        "doc_id", "row_hash", "source", F.col("size").cast("bigint").alias("size"), "source_size", "target",
        (F.col("whole") + F.col("mass")).cast("bigint").alias("copies"),
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What ``copies_by_document`` needs: words as size, and a hash that tells rows of equal id apart."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("row_hash"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
    )


@sparing("_id", "_times", "_row", "_copy")
def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (``doc_id``, ``text``, ``source`` and others), each as often as taken.

    Null ids, texts and sources are values of their own. Rows of equal id and text share their
    copies, and come out with the other columns of one of them.
    """
    taken = copies_by_document(document_sizes(docs), weights, share, most, seed)
    # Structs of two null ids are equal, so the join takes the keys that the rows are already dealt by, and texts move once.
    times = taken.groupBy(F.struct("doc_id").alias("_id"), F.col("row_hash").alias("_row")).agg(F.sum("copies").cast("int").alias("_times"))
    keyed = docs.withColumns({"_id": F.struct("doc_id"), "_row": F.xxhash64("text")}).dropDuplicates(["_id", "_row"])
    joined = keyed.join(times.filter("_times > 0"), ["_id", "_row"])
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
