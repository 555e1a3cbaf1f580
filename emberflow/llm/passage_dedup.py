"""Removal of passages that an earlier document holds already.

A byte goes if a string of ``LEAST`` bytes around it also starts in a document of smaller id. Such strings are found with suffix
arrays, each over the suffixes that could share a beginning:

1. Documents are written in slices of some megabytes. Every window of ``LEAST`` bytes has an anchor, the run of
   ``ANCHOR`` bytes in it with the smallest hash, so equal windows have equal anchors. Neighbouring windows with one anchor are a piece.
2. Hashes of the anchors are dealt by value, and a bit for each tells its slice whether it occurs anywhere else.
3. Pieces with a repeated anchor are dealt by its hash; of equal pieces in a slice only the earliest document's goes. Where they
   meet, the maximal repeats among them (``repeat_groups``) say which bytes an earlier document has.
4. The answers return to the slices, which drop the bytes.

Only hashes, repeated pieces and answers are shuffled. The number of buckets grows with the text, so that
their size doesn't. Repeats are sought in one part of a bucket after another, as suffixes take many times the memory of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, Numbers, by_column, map_columns
from emberflow.llm.repeat_groups import maximal_repeats, window_hashes
from emberflow.sources.tables import materialize

LEAST, ANCHOR = 50, 20
SLICE_BYTES = 4_000_000
BUCKET_BYTES = 1 << 25
_LEAST_BUCKETS = 192
PARTS = 16  # of a bucket
_PLACE = np.uint64((1 << 23) - 1)
_NO_ID = -(2**63)
_MESSAGE = "slice bigint, bucket bigint, parts array<binary>"


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(np.ascontiguousarray(a).tobytes(), 1) for a in arrays]


def _unpack(parts: list[bytes], *types: str) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(p), t) for p, t in zip(parts, types, strict=True)]


def _slices(docs: DataFrame) -> DataFrame:
    """``slice``, ``ids``, ``lengths`` and the compressed ``text`` of some megabytes of documents."""

    def cut(batches: Iterator[Columns]) -> Iterator[Columns]:
        number, ids, texts, size = TaskContext.get().partitionId() << 24, [], [], 0

        def finish() -> Columns:
            whole = np.frombuffer(b"".join(texts), np.uint8)
            return {"slice": [number], "ids": [ids], "lengths": [list(map(len, texts))], "text": _pack(whole)}

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text)
                size += len(text) + 64
                if size >= SLICE_BYTES:
                    yield finish()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield finish()

    return map_columns(docs, cut, "slice bigint, ids array<bigint>, lengths array<bigint>, text binary")


def _pieces(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and anchor hash of the pieces of a slice."""
    last = np.repeat(np.cumsum(lengths), lengths) - LEAST  # of the windows in each byte's document
    begins, ends, keys = [], [], []
    step = int(_PLACE) // 2
    for at in range(0, len(text), step):
        hashes = window_hashes(text[at : at + step + LEAST - 1], ANCHOR)
        # The smallest hash of each window and its first place, in one number.
        best, width, wanted = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1, LEAST - ANCHOR + 1
        while width < wanted and len(best):
            shift = min(width, wanted - width)
            best, width = np.minimum(best[:-shift], best[shift:]), width + shift
        inside = np.flatnonzero(np.arange(at, at + len(best)) <= last[at : at + len(best)])
        if len(inside):
            place = (best[inside] & _PLACE).astype(np.int64)
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            begins.append(at + inside[first])
            ends.append(at + inside[np.r_[first[1:], len(inside)] - 1] + LEAST)
            keys.append(hashes[place[first]])
    none = np.zeros(0, np.int64)
    # The smallest hashes were chosen; another multiplication spreads them evenly again.
    key = np.concatenate([*keys, none.astype(np.uint64)]) * np.uint64(0xD6E8FEB86659FD93)
    key ^= key >> np.uint64(32)
    return np.concatenate([*begins, none]), np.concatenate([*ends, none]), key * np.uint64(0xD6E8FEB86659FD93)


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _bucket_ends(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, first, end) of sorted keys."""
    bucket = _bucket_of(keys, buckets)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return list(zip(bucket[first].tolist(), first.tolist(), [*first[1:].tolist(), len(keys)], strict=False))


def _by_bucket(batches: Iterator[Columns]) -> Iterator[tuple[int, Iterator[tuple]]]:
    return groupby((row for batch in batches for row in zip(*batch.values(), strict=True)), itemgetter(1))


def _dealt(messages: DataFrame) -> DataFrame:
    return messages.repartition("bucket").sortWithinPartitions("bucket")


def _repeated_anchors(slices: DataFrame, buckets: int) -> DataFrame:
    """For each slice and bucket, bits that say which of the slice's sorted anchors occur more than once."""

    def send(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for number, _, lengths, packed in zip(*batch.values(), strict=True):
                [text] = _unpack([packed], "u1")
                keys, times = np.unique(_pieces(text, np.array(lengths))[2], return_counts=True)
                low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]  # the bucket tells most of the rest
                yield by_column(["slice", "bucket", "parts"], [
                    (number, b, [low[i:j].tobytes(), np.packbits(times[i:j] > 1).tobytes()])
                    for b, i, j in _bucket_ends(keys, buckets)
                ])

    def meet(batches: Iterator[Columns]) -> Iterator[Columns]:
        for bucket, rows in _by_bucket(batches):
            numbers, _, parts = zip(*rows, strict=True)
            low = np.frombuffer(b"".join(p[0] for p in parts), np.uint8).reshape(-1, 6)
            keys = np.pad(low, ((0, 0), (0, 2))).view("<u8").ravel()
            sizes = [len(p[0]) // 6 for p in parts]
            again = np.concatenate([np.unpackbits(np.frombuffer(p[1], np.uint8), count=n) for p, n in zip(parts, sizes, strict=True)])
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            repeated = np.split((times[which] > 1) | (again > 0), np.cumsum(sizes)[:-1])
            yield by_column(["slice", "bucket", "bits"], [
                (n, bucket, np.packbits(r).tobytes()) for n, r in zip(numbers, repeated, strict=True)
            ])

    return map_columns(_dealt(map_columns(slices, send, _MESSAGE)), meet, "slice bigint, bucket bigint, bits binary")


def _send_pieces(slices: DataFrame, buckets: int) -> DataFrame:
    """Pieces with repeated anchors for each bucket, and a row with negative bucket that says where each slice has them."""

    def send(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for number, ids, lengths, packed, found in zip(*batch.values(), strict=True):
                [text] = _unpack([packed], "u1")
                lengths = np.array(lengths)
                begins, ends, keys = _pieces(text, lengths)
                known, which = np.unique(keys, return_inverse=True)
                bits = {f["bucket"]: f["bits"] for f in found or ()}
                repeated = np.concatenate([np.zeros(0, np.uint8), *(
                    np.unpackbits(np.frombuffer(bits[b], np.uint8), count=j - i) for b, i, j in _bucket_ends(known, buckets)
                )]).astype(bool)[which]
                begins, ends, keys = begins[repeated], ends[repeated], keys[repeated]
                if not len(begins):
                    continue
                owners = np.array([_NO_ID if i is None else i for i in ids])
                owners = owners[np.searchsorted(np.cumsum(lengths), begins, "right")]
                # Equal pieces are one, of the earliest document.
                raw, same = text.tobytes(), Numbers()
                piece = np.fromiter((same[raw[i:j]] for i, j in zip(begins.tolist(), ends.tolist(), strict=True)), np.int64, len(begins))
                order = np.lexsort((owners, piece))
                first = order[np.r_[True, np.diff(piece[order]) > 0]]
                later = owners > owners[first][piece]
                rows = [(number, -1 - number % buckets, _pack(begins, piece.astype("<u4"), (ends - begins).astype(np.uint8), later))]
                by_key = np.argsort(keys[first], kind="stable")
                texts, part = list(same), _bucket_of(keys[first][by_key], buckets * PARTS) % np.uint64(PARTS)
                for b, i, j in _bucket_ends(keys[first][by_key], buckets):
                    own = by_key[i:j]
                    joined = np.frombuffer(b"".join(texts[k] for k in own), np.uint8)
                    size = (ends - begins)[first[own]].astype(np.uint8)
                    in_part = np.bincount(part[i:j].astype(np.int64), minlength=PARTS).astype("<u4")
                    rows.append((number, b, _pack(own.astype("<u4"), owners[first[own]], size, joined, in_part)))
                yield by_column(["slice", "bucket", "parts"], rows)

    return map_columns(slices, send, _MESSAGE)


def _repeated_spans(owners: np.ndarray, sizes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of what earlier documents have of each piece; the end is 0 if they have nothing."""
    ends = np.cumsum(sizes, dtype=np.int64)
    length, count, piece, offset = maximal_repeats(text, ends - sizes, ends, LEAST, owners)
    begin, end = np.full(len(sizes), 255, np.uint8), np.zeros(len(sizes), np.uint8)
    if len(length):
        earliest = np.minimum.reduceat(owners[piece], np.cumsum(count) - count)
        gone = owners[piece] > np.repeat(earliest, count)
        piece, offset, length = piece[gone], offset[gone], np.repeat(length, count)[gone]
        # All repeats of a piece hold its anchor, so together they are one span.
        np.minimum.at(begin, piece, offset.astype(np.uint8))
        np.maximum.at(end, piece, (offset + length).astype(np.uint8))
    return begin, end


def _compare(batches: Iterator[Columns]) -> Iterator[Columns]:
    """For each slice, the part of each of its pieces that earlier documents have."""
    for bucket, rows in _by_bucket(batches):
        if bucket < 0:
            yield by_column(["slice", "bucket", "parts"], list(rows))
            continue
        slices, pieces = [], []
        for number, _, parts in rows:
            names, owners, sizes, text, in_part = _unpack(parts, "<u4", "<i8", "u1", "u1", "<u4")
            cuts = np.cumsum(in_part)[:-1]
            text_cuts = np.r_[0, np.cumsum(sizes, dtype=np.int64)][cuts]
            slices.append(number)
            pieces.append((names, np.split(owners, cuts), np.split(sizes, cuts), np.split(text, text_cuts)))
        spans = [[] for _ in slices]
        # Pieces with one anchor are in one part.
        for part in range(PARTS):
            owners, sizes, text = (np.concatenate([p[k][part] for p in pieces]) for k in (1, 2, 3))
            own = np.cumsum([len(p[1][part]) for p in pieces])[:-1]
            for found, *span in zip(spans, *(np.split(s, own) for s in _repeated_spans(owners, sizes, text)), strict=True):
                found.append(span)
        out = []
        for number, (names, *_), found in zip(slices, pieces, spans, strict=True):
            begin, end = map(np.concatenate, zip(*found, strict=True))
            hit = np.flatnonzero(end)
            if len(hit):
                out.append((number, bucket, _pack(names[hit], begin[hit], end[hit])))
        yield by_column(["slice", "bucket", "parts"], out)


def _remove(batches: Iterator[Columns]) -> Iterator[Columns]:
    for batch in batches:
        for _, ids, lengths, packed, found in zip(*batch.values(), strict=True):
            [text] = _unpack([packed], "u1")
            change = np.zeros(len(text) + 1, np.int32)
            places = [f["parts"] for f in found or () if f["bucket"] < 0]
            if places:
                begins, piece, size, later = _unpack(places[0], "<i8", "<u4", "u1", "?")
                spans = np.zeros((2, piece.max() + 1), np.int64)
                for f in found:
                    if f["bucket"] >= 0:
                        own, *span = _unpack(f["parts"], "<u4", "u1", "u1")
                        spans[:, own] = span
                low = begins + np.where(later, 0, spans[0][piece])
                high = begins + np.where(later, size, spans[1][piece])
                np.add.at(change, low, 1)
                np.add.at(change, high, -1)
            gone = np.cumsum(change[:-1]) > 0
            ends = np.cumsum(lengths)
            rows = []
            for doc_id, begin, end in zip(ids, ends - lengths, ends, strict=True):
                own = gone[begin:end]
                runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((doc_id, end - begin, int(own.sum()), runs, text[begin:end][~own].tobytes()))
            yield by_column(["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], rows)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the passages of ``LEAST`` or more bytes that a document of smaller id has.

    Texts are taken as UTF-8, and what is removed can begin or end inside a character. Passages are judged on the
    texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes left), a row for
    each row. Ids are integers; a null id counts as smallest, rows that repeat an id as one document, whose own
    repeats stay. A null text counts as empty. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    slices = materialize(_slices(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))), "slices")
    total = slices.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    buckets = _LEAST_BUCKETS + total // BUCKET_BYTES

    def with_messages(messages: DataFrame, name: str, part: str) -> DataFrame:
        found = materialize(messages, name).groupBy("slice").agg(F.collect_list(F.struct("bucket", part)).alias("found"))
        return slices.join(found, "slice", "left")

    anchors = with_messages(_repeated_anchors(slices, buckets), "repeated-anchors", "bits")
    answers = map_columns(_dealt(_send_pieces(anchors, buckets)), _compare, _MESSAGE)
    removed = map_columns(with_messages(answers, "passages", "parts"), _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return removed.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
