"""Text fingerprints from polynomial prefix hashes.

A text's code points c0, c1, ... give the prefix sums of c_i * B**i modulo 2**31 - 1, for two
bases B. The difference of two entries, divided by the power at its start, is the hash of that span, wherever
it stands. So any two spans compare in constant time, and the longest common extension of two positions is
found by binary search.

The fingerprint of a text holds the hash of the whole text and a sketch of all its spans of 16 code
points: the spans fall into 128 bins, and each bin keeps 8 bits of its smallest hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, by_column, map_columns
from emberflow.sources.tables import materialize

SPAN = 16
BINS = 128
_BASES = (1_000_003, 1_664_525_013)
_P = (1 << 31) - 1
_NONE = np.uint64(2**64 - 1)


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo 2**31 - 1, for x below 2**62."""
    x = (x & np.uint64(_P)) + (x >> np.uint64(31))
    x = (x & np.uint64(_P)) + (x >> np.uint64(31))
    return np.where(x == np.uint64(_P), np.uint64(0), x)


class _Powers:
    """Powers of a base and of its inverse, as far as they were needed."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, _P))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            m = len(self.up)
            self.up, self.down = (
                np.concatenate([x, _reduce(x * np.uint64(pow(b, m, _P)))])
                for x, b in zip((self.up, self.down), self.bases, strict=True)
            )


_POWERS = tuple(map(_Powers, _BASES))


class PrefixHashes:
    """Prefix hashes of one text."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.sums = []
        for powers in _POWERS:
            powers.reach(self.n + 1)
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(_reduce(points * powers.up[: self.n]), out=sums[1:])
            self.sums.append(_reduce(sums))

    def spans(self, starts, length: int) -> np.ndarray:
        """62-bit hashes of the spans of ``length`` at ``starts`` (an array or a slice)."""
        ends = slice(starts.start + length, starts.stop + length) if isinstance(starts, slice) else starts + length
        first, second = (
            _reduce((sums[ends] + np.uint64(_P) - sums[starts]) * powers.down[starts])
            for sums, powers in zip(self.sums, _POWERS, strict=True)
        )
        return (first << np.uint64(31)) | second

    def all_spans(self, length: int) -> np.ndarray:
        return self.spans(slice(0, max(0, self.n - length + 1)), length)

    def span(self, start: int, length: int) -> int:
        return int(self.spans(np.array([start]), length)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _sketch(parts: list[np.ndarray]) -> np.ndarray:
    """Smallest mixed hash per bin over all parts."""
    smallest = np.full(BINS, _NONE)
    for spans in parts:
        mixed = spans * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum.at(smallest, (mixed >> np.uint64(57)).astype(np.intp), mixed)
    return smallest


def _written(whole: int, smallest: np.ndarray) -> str:
    """16 digits for the whole text, then two per bin; 00 is an empty bin."""
    values = np.where(smallest == _NONE, np.uint64(0), (smallest >> np.uint64(20)) % np.uint64(255) + np.uint64(1))
    return f"{whole:016x}" + values.astype(np.uint8).tobytes().hex()


def _whole(hashes: PrefixHashes) -> int:
    return hashes.span(0, hashes.n)


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; equal texts have equal ones. Null counts as empty."""
    hashes = PrefixHashes(text or "")
    return _written(_whole(hashes), _sketch([hashes.all_spans(min(SPAN, max(1, hashes.n)))]))


def likeness(first: str, second: str) -> float:
    """Estimated share of common spans of two fingerprints' texts, from 0 to 1 (equal texts)."""
    if first == second:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), np.uint8) for x in (first, second))
    filled = np.count_nonzero(a | b)
    equal = np.count_nonzero((a == b) & (a > 0)) / max(1, filled)
    jaccard = max(0.0, (equal - 1 / 255) / (1 - 1 / 255))  # one bin in 255 agrees by chance
    return 2 * jaccard / (1 + jaccard)


def fingerprint_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` of the whole ``text_col``; a null text counts as empty."""
    made = F.pandas_udf(lambda texts: texts.map(fingerprint).astype(object), "string")
    return docs.withColumn("fingerprint", made(F.coalesce(F.col(text_col), F.lit(""))))


class _Text:
    def __init__(self, text: str) -> None:
        self.text, self.hashes = text, PrefixHashes(text)
        self.spans = self.hashes.all_spans(SPAN)


def _edit(doc: _Text, after: _Text) -> tuple:
    """Compare a text with its edited form, whose second half starts the next text.

    Only the spans across the seam are hashed anew; the others come from the two texts' prefix hashes.
    """
    n, half = len(doc.text), len(doc.text) // 2
    kept, added = n - half, min(half, len(after.text))
    edited = doc.text[:kept] + after.text[:added]
    print_, print_after = (_written(_whole(x.hashes), _sketch([x.spans])) if len(x.text) >= SPAN else fingerprint(x.text)
                           for x in (doc, after))
    if kept >= SPAN and added >= SPAN:
        seam = PrefixHashes(edited[kept - SPAN + 1 : kept + SPAN - 1]).all_spans(SPAN)
        parts = [doc.spans[: kept - SPAN + 1], seam, after.spans[: added - SPAN + 1]]
        # The whole text's hash: that of the start, and that of the rest moved behind it.
        sums = [
            (int(a[kept]) + int(b[added]) * int(powers.up[kept])) % _P
            for a, b, powers in zip(doc.hashes.sums, after.hashes.sums, _POWERS, strict=True)
        ]
        print_edited = _written((sums[0] << 31) | sums[1], _sketch(parts))
    else:
        print_edited = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return n, digest, print_, print_edited, likeness(print_, print_edited), likeness(print_, print_after)


_RESULT = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_half_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each text is to an edited copy of itself and to the next document.

    In the edited copy, the last half of the code points is replaced by as many from the start of the
    next document in the order of ``id_col`` (the last is followed by the first). Null ids come first,
    equal ids are ordered by text, and a null text counts as empty. A single document follows itself.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def pairs(batches: Iterator[Columns]) -> Iterator[Columns]:
        """Results of all but a partition's last document, and the texts at its two ends."""
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                now = _Text(text)
                if last is None:
                    rows.append((part, "first", text, None, *[None] * 6))
                else:
                    rows.append((part, None, None, last[0], *_edit(last[1], now)))
                last = doc_id, now
            yield by_column(columns, rows)
        if last:
            yield by_column(columns, [(part, "last", last[1].text, last[0], *[None] * 6)])

    def across(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(*batch.values(), strict=True)
            yield by_column(columns[3:], [(d, *_edit(_Text(a), _Text(b))) for d, a, b in rows])

    schema = f"part int, place string, text string, doc_id {id_type}, {_RESULT}"
    columns = [c.split()[0] for c in schema.split(", ")]
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    done = materialize(map_columns(ordered, pairs, schema), "half-edits")
    inner = done.filter("place is null").select("doc_id", *columns[4:])
    # The partitions' ends: one first and one last text each.
    first = done.filter("place = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    order = Window.orderBy("part")
    following = done.filter("place = 'first'").select("part").select(
        "part", F.coalesce(F.lead("part").over(order), F.min("part").over(order)).alias("next_part")
    )
    ends = done.filter("place = 'last'").select("part", "doc_id", "text").join(following, "part").join(first, "next_part")
    ends = ends.select("doc_id", "text", "next_text")
    return inner.unionByName(map_columns(ends, across, f"doc_id {id_type}, {_RESULT}"))
