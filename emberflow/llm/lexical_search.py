"""Ranked search for whole texts by the words that they share with documents.

A document is a vector of impacts, one for each term, which fall with its length and saturate with repeats; the terms' weights
fall with the number of documents holding them. The search for the largest inner products goes by length:

* Each task orders its vectors by length and cuts them into buckets. By the Cauchy-Schwarz inequality no vector
  of a bucket scores above the longest one's length times the query's, so most buckets are passed over once good
  documents are known.
* In other buckets, the products over the query's heaviest coordinates and the same inequality for the others bound
  each vector's score.
* What is left is scored exactly, in integers.

Queries are answered in blocks with a bounded vocabulary. Each block reads all documents once, and only its own terms' counts are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from math import floor, log

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, Numbers, by_column, map_columns
from emberflow.sources.tables import materialize

MOST_TERMS, MOST_ITEMS = 1 << 14, 4096  # in a block of queries
BUCKET, CHUNK_ENTRIES, FOCUS = 256, 2_000_000, 8
_MERGED = 256
_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_TERM_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _OTHER, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_OTHER))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII in UTF-8 text; A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


class _Queries:
    """A block of queries: their terms' numbers, and each query's terms with repeats."""

    def __init__(self) -> None:
        self.ids, self.terms, self.counts, self.vocabulary = [], [], [], Numbers()

    def add(self, item_id, text: bytes) -> None:
        found, counts = np.unique([self.vocabulary[t] for t in terms(text)], return_counts=True)
        if len(found):
            self.ids.append(item_id)
            self.terms.append(found.astype(np.int64))
            self.counts.append(counts.astype(np.int64))

    def full(self) -> bool:
        return len(self.vocabulary) >= MOST_TERMS or len(self.ids) >= MOST_ITEMS


def _blocks(items: DataFrame) -> Iterator[_Queries]:
    block = _Queries()
    for item_id, text in items.toLocalIterator():
        block.add(item_id, bytes(text))
        if block.full():
            yield block
            block = _Queries()
    if block.ids:
        yield block


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and the numbers and counts of the terms in ``vocabulary``, as packed integers."""

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch["text"]:
                words = terms(text)
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                numbers.append(found.astype("<i4").tobytes())
                counts.append(times.astype("<i4").tobytes())
            yield {"doc_id": batch["doc_id"], "n": sizes, "terms": numbers, "counts": counts}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs, count, f"doc_id {id_type}, n bigint, terms binary, counts binary")


def _holders(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=n_terms)
        yield {"term": np.flatnonzero(total), "n": total[total > 0]}

    out = np.zeros(n_terms, np.int64)
    for term, n in map_columns(counted.select("terms"), count, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class _Search:
    """The best documents for each query among those that a task has seen."""

    def __init__(self, queries: _Queries, weights: np.ndarray, k: int) -> None:
        self.k, self.root = k, np.sqrt(weights.astype(np.float64))
        self.best: list[list[tuple]] = [[] for _ in queries.ids]
        self.floor = np.ones(len(queries.ids))  # only scores above 0 count
        self.queries = []
        for found, counts in zip(queries.terms, queries.counts, strict=True):
            length = counts * self.root[found]
            order = np.argsort(-length, kind="stable")
            self.queries.append((found[order], (counts * weights[found])[order], length[order]))
        self.lengths = np.array([np.linalg.norm(length) for *_, length in self.queries])
        self.rest = [np.linalg.norm(length[FOCUS:]) for *_, length in self.queries]

    def add(self, doc_ids: list, docs: np.ndarray, found: np.ndarray, impacts: np.ndarray) -> None:
        """Take entries (document's place in ``doc_ids``, term, impact) into account."""
        squares = np.bincount(docs, (impacts * self.root[found]) ** 2, len(doc_ids))
        by_length = np.argsort(-squares, kind="stable")
        rank = np.empty(len(doc_ids), np.int64)
        rank[by_length] = np.arange(len(doc_ids))
        order = np.argsort(rank[docs], kind="stable")
        ranks, found, impacts = rank[docs][order], found[order], impacts[order]
        for begin in range(0, len(doc_ids), BUCKET):
            longest = squares[by_length[begin]]
            open_ = np.flatnonzero(self.lengths * np.sqrt(longest) * (1 + 1e-9) >= self.floor)
            if not len(open_):
                break  # all later vectors are shorter
            own = slice(*np.searchsorted(ranks, [begin, begin + BUCKET]))
            bucket = np.zeros((len(self.root), BUCKET), np.int64)
            bucket[found[own], ranks[own] - begin] = impacts[own]
            inside = by_length[begin : begin + BUCKET]
            left = np.zeros(BUCKET)
            left[: len(inside)] = squares[inside]
            for q in open_:
                self._scan(q, bucket, left, [doc_ids[i] for i in inside])

    def _scan(self, q: int, bucket: np.ndarray, squares: np.ndarray, doc_ids: list) -> None:
        numbers, weights, length = self.queries[q]
        heavy = bucket[numbers[:FOCUS]] * self.root[numbers[:FOCUS], None]
        others = np.sqrt(np.maximum(squares - (heavy**2).sum(0), 0) + squares * 1e-12)
        bound = (length[:FOCUS] @ heavy + self.rest[q] * others) * (1 + 1e-9)
        left = np.flatnonzero(bound >= self.floor[q])
        scores = weights @ bucket[numbers][:, left]
        good = scores >= self.floor[q]
        new = [(-s, doc_ids[i] is None, doc_ids[i]) for s, i in zip(scores[good].tolist(), left[good].tolist(), strict=True)]
        if new:
            self.best[q] = sorted(self.best[q] + new, key=lambda r: r if r[2] is not None else r[:2])[: self.k]
            if len(self.best[q]) == self.k:
                self.floor[q] = -self.best[q][-1][0]


def _best_documents(counted: DataFrame, queries: _Queries, k: int, item_type: str) -> DataFrame:
    n_docs, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _holders(counted, len(queries.vocabulary))
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)

    def search(batches: Iterator[Columns]) -> Iterator[Columns]:
        part = TaskContext.get().partitionId()
        search = _Search(queries, weights, k)

        def finish() -> None:
            entries = [np.frombuffer(b"".join(parts), "<i4").astype(np.int64) for parts in (found, times)]
            docs = np.repeat(np.arange(len(ids)), [len(f) // 4 for f in found])
            middle = (25 + 75 * np.array(sizes, np.int64) * n_docs // n_terms)[docs]
            search.add(ids, docs, entries[0], 1_000_000_000 * entries[1] // (1000 * entries[1] + 8 * middle))

        ids, sizes, found, times, size = [], [], [], [], 0
        for row in chain.from_iterable(zip(*b.values(), strict=True) for b in batches):
            for column, value in zip((ids, sizes, found, times), row, strict=True):
                column.append(value)
            size += len(row[2]) // 4 + 64
            if size >= CHUNK_ENTRIES:
                finish()
                ids, sizes, found, times, size = [], [], [], [], 0
        if ids:
            finish()
        yield by_column(["part", "item_id", "doc_id", "score"], [
            (part, item_id, doc_id, -score)
            for item_id, best in zip(queries.ids, search.best, strict=True) for score, _, doc_id in best
        ])

    id_type = counted.schema["doc_id"].dataType.simpleString()
    holding = counted.filter("octet_length(terms) > 0")
    return map_columns(holding, search, f"part int, item_id {item_type}, doc_id {id_type}, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0 count, and equal ones go by document
    id, nulls last. Null and empty texts have no terms: such items get no rows, and such documents don't count in the
    statistics. Items repeated with the same text count once; rows that repeat a document id are documents of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    texts = docs.select("doc_id", text)
    item_type = items.schema["item_id"].dataType.simpleString()
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = []
    for block in _blocks(items.select("item_id", text).distinct()):
        counted = materialize(_term_counts(texts, dict(block.vocabulary)), "term-counts")
        best = _best_documents(counted, block, k, item_type)
        # First among some tasks, then among all, so that no task gets the rows of very many others.
        for group in (["item_id", F.floor(F.col("part") / _MERGED)], ["item_id"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= k)
        ranked.append(best.select("item_id", "rank", "doc_id", "score"))
    if not ranked:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score bigint")
    return reduce(DataFrame.unionByName, ranked)
