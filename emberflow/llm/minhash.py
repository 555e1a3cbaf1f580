"""Near-duplicate documents by word shingles, found with fast similarity sketches.

A sketch has one entry per bin. In each round, every shingle of the document falls into one bin by a hash of the
round, and bins that are still empty keep their smallest hash. After as many rounds as there are bins, round
i puts all shingles into bin i, so every bin is filled, however short the document. Two documents agree in a bin with a probability
equal to the similarity of their sets, and the number of agreements is concentrated as if bins were independent.

Candidates share a band of bins. In each bucket of a band, every document meets one leader only, a different one in
each band, and the groups that come of it are joined. What is left are documents of different groups in one bucket. Small
buckets are compared pair by pair; in crowded ones, ``star_candidates`` finds the pairs that can be linked from what sets
each document apart from the others. So a group of many copies costs a few comparisons per document, and no link between
different groups is lost. All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, map_columns, sparing
from emberflow.llm.components import connected_components
from emberflow.sources.tables import materialize

BANDS, ROWS = 32, 5
# Documents that agree in fewer of 128 one-bit entries than this are similar at 0.8 with a probability below 1e-6.
_BITS, _MOST_UNEQUAL = 128, 32
# Buckets of more documents than this aren't compared pair by pair.
CROWDED = 64
# Members of a star whose shingles are counted to find what most of them share.
_COUNTED = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MOST_WORDS = 1 << 20
_NONE = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, length: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``length`` words; of all words if there are fewer.

    Words lie between ASCII white space; A-Z count as lower case. ``known`` keeps the words' hashes.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total = _mix(total * _ODD + values[i : len(values) - length + 1 + i])
    return np.unique(total)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` entries per set; an empty set gives entries of all ones."""
    out = np.full(len(sets) * bins, _NONE)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * bins):
        if not len(values):
            break
        mixed = _mix(values + np.uint64((turn + 1) * int(_ODD) % 2**64))
        at = (mixed >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        place = owner * bins + np.asarray(at).astype(np.int64)
        # Entries of earlier rounds are final: only empty bins take part.
        free = out[place] == _NONE
        np.minimum.at(out, place[free], mixed[free])
        open_ = (out.reshape(-1, bins) == _NONE).any(axis=1)[owner]
        owner, values = owner[open_], values[open_]
    return out.reshape(-1, bins)


def _sketch_rows(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash``, band keys and one bit of each of 128 bins."""

    def sketch(batches: Iterator[Columns]) -> Iterator[Columns]:
        known = _WordHashes()
        weights = _mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for begin in range(0, len(batch["doc_id"]), 500):
                if len(known) > _MOST_WORDS:
                    known.clear()
                sets = [shingle_set(t, words, known) for t in batch["text"][begin : begin + 500]]
                table = sketches(sets, BANDS * ROWS)
                keys = _mix((table.reshape(len(sets), BANDS, ROWS) * weights).sum(axis=2)).view(np.int64)
                bits = np.packbits((table[:, :_BITS] & np.uint64(1)).astype(np.uint8), axis=1).view(">i8")
                yield {
                    "doc_id": batch["doc_id"][begin : begin + 500],
                    "n_shingles": [len(s) for s in sets],
                    "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": list(keys), "bits0": bits[:, 0].astype(np.int64), "bits1": bits[:, 1].astype(np.int64),
                }

    return map_columns(docs, sketch, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, set_hash binary, "
        "bands array<bigint>, bits0 bigint, bits1 bigint"
    ))


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the whole set ``shingles`` of all documents."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def full(batches: Iterator[Columns]) -> Iterator[Columns]:
        known = _WordHashes()
        for batch in batches:
            if len(known) > _MOST_WORDS:
                known.clear()
            yield {"doc_id": batch["doc_id"], "shingles": [shingle_set(t, words, known).tobytes() for t in batch["text"]]}

    return materialize(map_columns(docs, full, f"doc_id {id_type}, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full ``sets`` are similar enough."""
    id_type = sets.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            keep = []
            for first, second in zip(batch["first"], batch["second"], strict=True):
                x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield {k: [v for v, good in zip(batch[k], keep, strict=True) if good] for k in ("a", "b")}

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("first"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("second"))
    return map_columns(pairs.join(first, "a").join(second, "b"), compare, f"a {id_type}, b {id_type}")


def _differences(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each member of a star differs from the shingles that most of a few counted members share.

    Adds ``n`` (size of the set), ``d`` (shingles in the set or the shared ones, but not in both) and ``apart``, the first of
    these in an order that all members of a star use: those that few counted members differ in come first. The 256 bits of ``odd`` tell
    which hash values an odd number of them has. Two members differ in at least as many shingles as in these bits.
    """
    id_type = sets.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                values, times = np.unique(np.concatenate([np.frombuffer(m, np.uint64) for m in members]), return_counts=True)
                often = 2 * times > len(members)
                unlike = np.where(often, len(members) - times, times)
                keep = times > 1
                found.append((values[keep].tobytes(), often[keep].tobytes(), unlike[keep].astype("<i8").tobytes()))
            yield {"hub": batch["hub"]} | dict(zip(("known", "often", "unlike"), map(list, zip(*found, strict=True)), strict=True))

    def differ(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            sizes, distances, apart, odd = [], [], [], []
            for own, known, often, unlike in zip(*(batch[k] for k in ("shingles", "known", "often", "unlike")), strict=True):
                own, known = np.frombuffer(own, np.uint64), np.frombuffer(known, np.uint64)
                shared = known[np.frombuffer(often, bool)]
                other = np.setxor1d(own, shared, assume_unique=True)
                at = np.minimum(np.searchsorted(known, other), max(len(known) - 1, 0))
                rank = np.zeros(len(other), np.int64)
                if len(known):
                    rank = np.where(known[at] == other, np.frombuffer(unlike, "<i8")[at], 0)
                most = len(own) * (100 - percent) // percent + 1
                sizes.append(len(own))
                distances.append(len(other))
                apart.append(other[np.lexsort((other, rank))][:most].view(np.int64))
                times = np.bincount((other % np.uint64(256)).astype(np.int64), minlength=256)
                odd.append(np.packbits((times & 1).astype(np.uint8)).view("<i8"))
            kept = {k: batch[k] for k in ("hub", "doc_id", "component")}
            yield kept | {"n": sizes, "d": distances, "apart": apart, "odd": odd}

    by_hash = Window.partitionBy("hub").orderBy(F.xxhash64("doc_id"), "doc_id")
    few = stars.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= _COUNTED)
    members = few.join(sets, "doc_id").groupBy("hub").agg(F.collect_list("shingles").alias("members"))
    counted = map_columns(members, count, f"hub {id_type}, known binary, often binary, unlike binary")
    return map_columns(stars.join(sets, "doc_id").join(counted, "hub"), differ, (
        f"hub {id_type}, doc_id {id_type}, component {id_type}, n bigint, d bigint, apart array<bigint>, odd array<bigint>"
    ))


def star_candidates(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all linked documents of one star which are in different components.

    ``stars`` has ``hub``, ``doc_id`` and ``component``. Let a member differ from any fixed set in d shingles. Two members with n
    and m shingles are linked if they differ from each other in at most s * (n + m) shingles, where s is (100 - percent) /
    (100 + percent). With the excess e = d - s * n this gives two cases:

    * The excesses of both add up to 0 or less. Then both are linked with the star's centre, the member of the least
      excess, and the pairs with the centre are enough.
    * They add up to more. Then at least half that sum of their differing shingles are the same ones. So they share
      one of the first, if each leaves out as many of its last as that number less one.

    Near copies of one text differ from it in shingles of their own, so few pairs share one of these. Their first common one must leave
    enough others behind it in both, and ``odd`` must not already show too many differences; most other pairs fail here.
    """
    q, s = 100 + percent, 100 - percent
    found = _differences(stars, sets, percent).withColumn("excess", F.expr(f"{q} * d - {s} * n"))  # times q, to be exact
    found = materialize(found, "differences")
    centres = found.groupBy("hub").agg(F.min(F.struct("excess", "doc_id", "component")).alias("centre"))
    placed = found.join(centres, "hub")
    central = placed.filter("excess + centre.excess <= 0 and component <> centre.component").select(
        F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")
    )
    # Of two documents, the one of the larger excess looks for the other. It is not linked with the centre.
    for_others = f"greatest(1, ceil((greatest(excess, 1 - centre.excess) + excess) / {2 * q}D))"
    for_itself = f"greatest(1, d - n * {s} div {percent})"

    def first(rows: DataFrame, common: str) -> DataFrame:
        part = F.expr(f"slice(apart, 1, cast(greatest(0, d - {common} + 1) as int))")
        return rows.select("hub", "doc_id", "component", "n", "d", "excess", "odd", F.posexplode(part).alias("place", "shingle"))

    looking = first(placed.filter("excess > 0 and excess + centre.excess > 0"), for_itself)
    unequal = " + ".join(f"bit_count(l.odd[{i}] ^ r.odd[{i}])" for i in range(4))
    pairs = looking.alias("l").join(first(placed, for_others).alias("r"), F.expr(
        "l.hub = r.hub and l.shingle = r.shingle and l.excess >= r.excess and l.component <> r.component "
        f"and 100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n) "
        f"and {2 * q} * least(l.d - l.place, r.d - r.place) >= l.excess + r.excess and {q} * ({unequal}) <= {s} * (l.n + r.n)"
    )).select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))
    return central.unionByName(pairs).distinct()


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by 100 * common shingles >= ``percent`` * all shingles of both.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is the
    row's own id), one row per row of ``docs``. ``percent`` must be at least 80, for which the bands are made. Texts without
    words are linked with nothing. Rows with a null id are grouped with nothing, get a null component
    and are kept. Ids should be unique: of several texts under one id, only one is compared with texts that are not equal to it.
    """
    if percent < 80:
        raise ValueError("the bands find pairs of a similarity of 0.8 or more")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    rows = materialize(_sketch_rows(texts, words), "sketches")
    # Equal sets are one class, and only its smallest document is compared further.
    classes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    chosen = rows.join(classes, ["set_hash", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    buckets = chosen.select("doc_id", "n_shingles", "bits0", "bits1", F.posexplode("bands").alias("band", "key"))
    order = F.struct(F.xxhash64("doc_id", "band").alias("at"), F.col("doc_id").alias("a"))
    leaders = buckets.groupBy("band", "key").agg(F.min(order).alias("leader"), F.count("*").alias("n")).filter("n > 1")
    leaders = leaders.select("band", "key", "n", F.col("leader.a").alias("a"))
    shared = materialize(buckets.join(leaders, ["band", "key"]), "buckets")
    met = shared.filter("a <> doc_id").select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()
    unique = texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    # All later comparisons read these sets, so the texts are moved once.
    sets = _full_sets(unique, words)
    links = materialize(_confirmed(met, sets, percent), "links")
    groups = connected_components(links)
    # Second pass: documents of one bucket that are still in different groups.
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "key", "n", "doc_id", "n_shingles", "bits0", "bits1", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("band", "key", "n").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    open_ = placed.join(mixed.filter("x <> y and n > 2").select("band", "key"), ["band", "key"], "left_semi")
    unequal = F.bit_count(F.expr("l.bits0 ^ r.bits0")) + F.bit_count(F.expr("l.bits1 ^ r.bits1"))
    small = open_.filter(F.col("n") <= CROWDED)
    rest = small.alias("l").join(small.alias("r"), (
        F.expr("l.band = r.band and l.key = r.key and l.doc_id < r.doc_id and l.component <> r.component")
        & F.expr(f"100 * least(l.n_shingles, r.n_shingles) >= {int(percent)} * greatest(l.n_shingles, r.n_shingles)")
        & (unequal <= _MOST_UNEQUAL)
    )).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
    # A crowded bucket belongs to the star of the document whose own buckets are fullest, as it is like most others.
    fullness = shared.groupBy("doc_id").agg(F.sum("n").alias("fullness"))
    crowded = open_.filter(F.col("n") > CROWDED).join(fullness, "doc_id")
    hubs = crowded.groupBy("band", "key").agg(F.max(F.struct("fullness", "doc_id")).alias("hub"))
    stars = crowded.join(hubs, ["band", "key"]).select(F.col("hub.doc_id").alias("hub"), "doc_id", "component").distinct()
    stars = materialize(stars, "stars")
    if not stars.isEmpty():
        rest = rest.unionByName(star_candidates(stars, sets, percent)).distinct()
    rest = materialize(rest.join(met, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_confirmed(rest, sets, percent)))
    of_class = classes.withColumnRenamed("doc_id", "least_id").join(
        groups.withColumnRenamed("node", "least_id"), "least_id", "left"
    ).select("set_hash", F.coalesce("component", "least_id").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.join(of_class, "set_hash", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")
    )


@sparing("_node")
def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with one row of each group of near duplicates, that of the smallest id.

    Rows without words or with a null id all stay. Different texts under one id are documents of their own; of rows that repeat both id and text, one stays.
    """
    named = F.col("doc_id").isNotNull()
    key, rows = "doc_id", docs
    if not docs.filter(named).groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Ids of equal length sort as texts like numbers do.
        node = F.concat_ws("-", F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.hex(F.xxhash64("text")))
        key, rows = "_node", docs.withColumn("_node", F.when(named, node))
        rows = rows.filter(named).dropDuplicates(["_node"]).unionByName(rows.filter(~named))
    others = near_duplicate_groups(rows, words, percent, id_col=key).filter("not kept").select(F.col("doc_id").alias(key))
    return rows.join(others.distinct(), key, "left_anti").select(docs.columns)
