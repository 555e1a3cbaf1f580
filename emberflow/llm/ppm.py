"""Log-probability of texts by prediction by partial matching (PPM).

The model counts which byte follows which context of up to five bytes, over all training documents. A byte is predicted
from the longest context that the model holds. If it never followed there, the model escapes to the next shorter
context, leaving out the bytes that the longer one has already ruled out. Each distinct byte of a context gives half a
count to the escape (method D). Below the empty context, all remaining bytes are equally likely.

Every continuation counts, however rare, so the counts grow with the corpus and stay in Spark. A byte's probability
depends only on itself and the five bytes before it. Each slice of documents therefore lists its distinct runs of six bytes, and
all runs get their probability at once, from short contexts to long ones. A context has at most 256 continuations, so no key is
frequent. The probabilities then return to their slices, where each document's are summed over its whole text.

Between slices and counts, words and runs travel packed, one row for each slice and bucket of keys: a row for each would
take several times the disk that the texts do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, Numbers, by_column, map_columns
from emberflow.llm.gram_table import GramTable
from emberflow.sources.tables import materialize

ORDER = 5
END = b"\n"
_CHUNK = 1 << 20
_TEXTS = 125
_SLICE_BYTES = 24_000_000
_MERGED_AT = 1 << 19


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Groups of text numbers and pieces, each piece with the ``ORDER`` bytes before it (zeros at a start)."""
    numbers, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        text = bytes(ORDER) + text
        for begin in range(0, len(text) - ORDER, _CHUNK):
            numbers.append(number)
            pieces.append(text[begin : begin + _CHUNK + ORDER])
            size += len(pieces[-1])
            if size >= _CHUNK:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    if pieces:
        yield numbers, pieces


def _grams(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, packed, and the place of its piece."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    packed = data[ORDER:].astype(np.uint64)
    for back in range(1, ORDER + 1):
        packed |= data[ORDER - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    owner = np.repeat(np.arange(len(pieces)), [len(p) - ORDER for p in pieces])
    return packed[np.arange(len(owner)) + owner * ORDER], owner


def _normal(text: bytes) -> list[bytes]:
    return text.lower().split()


def _joined(words: list[bytes]) -> bytes:
    """The text that is scored: the end follows the last word after no space."""
    return b" ".join(words[:-1]) + words[-1]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, all their second ones and so on, compressed."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: str = "<u8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by the gaps between them."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` by bucket, ascending within each, and where each bucket ends. Grams with the same context share one."""
    bucket = (keys >> np.uint64(8)) % np.uint64(buckets)
    return np.lexsort((keys, bucket)), np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))


def _word_keys(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _total(keys: list[bytes], uses: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of one bucket's rows, how often each is used in all of them, and each row's keys' places among them, end to end."""
    distinct, place = np.unique(np.concatenate([_unpacked_keys(k) for k in keys]), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([_unpacked(n) for n in uses])).astype(np.uint64), place


def _distinct(texts: list[bytes], trains: list[bool]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct packed grams of ``texts``, and how often each occurs where ``trains`` is true."""
    for counts in (True, False):
        for _, pieces in _pieces([t for t, own in zip(texts, trains, strict=True) if own == counts]):
            grams, n = np.unique(_grams(pieces)[0], return_counts=True)
            yield grams, n * counts


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all parts, and how often each occurs in them together."""
    distinct, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def log10_probabilities(grams: DataFrame) -> DataFrame:
    """``gram`` and ``log_p``: log10 probability of the last byte of each packed gram of ``ORDER`` + 1 bytes, given the others.

    ``grams`` has each gram once, with ``n``, how often it occurs in training: 0 for those that are only asked for.
    """
    ends = F.array(*[
        F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("gram")) for k in range(1, ORDER + 2)
    ])
    counted = materialize(
        grams.select(F.explode(ends).alias("end"), "n").groupBy("end.length", "end.gram").agg(F.sum("n").alias("n")), "byte-grams"
    )
    same = Window.partitionBy(F.shiftright("gram", 8))
    n, total, kinds = F.col("n"), F.col("total"), F.col("kinds")
    scored = None
    for length in range(1, ORDER + 2):
        rows = counted.filter(F.col("length") == length).select("gram", "n")
        if scored is not None:
            shorter = scored.select(F.col("gram").alias("end"), *[F.col(c).alias(f"end_{c}") for c in scored.columns[1:]])
            rows = rows.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))).join(shorter, "end")
        rows = rows.withColumns({"total": F.sum("n").over(same), "kinds": F.count_if(n > 0).over(same)})
        if scored is None:
            below = escaped = -F.log10(F.greatest(F.lit(1), 256 - kinds))
        else:
            # What the context has ruled out is missing from the next shorter one.
            rows = rows.withColumn("left", F.col("end_total") - F.sum(F.when(n > 0, F.col("end_n")).otherwise(0)).over(same))
            left, end_n = F.col("left"), F.col("end_n")
            further = F.when(left > 0, F.log10((F.col("end_kinds") - kinds) / 2 / left)).otherwise(0.0) + F.col("end_escaped")
            escaped = F.when(end_n > 0, F.log10(end_n - 0.5) - F.log10(left)).otherwise(further)
            below = F.col("end_log_p")
        # ``escaped`` holds after an escape from the gram's context, ``log_p`` when the context is the first one tried.
        rows = rows.withColumn("escaped", escaped)
        seen = F.when(n > 0, F.log10(n - 0.5) - F.log10(total)).otherwise(F.log10(kinds / 2 / total) + F.col("escaped"))
        scored = rows.select("gram", "n", "total", "kinds", "escaped", F.when(total > 0, seen).otherwise(below).alias("log_p"))
    return scored.select("gram", "log_p")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by PPM and by single words, both trained on the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (words independent, counts raised by 0.1) and ``score`` (PPM). Scores are log10
    probabilities. PPM reads the words in lower case (A-Z), with one space between them and an end. A null text
    counts as empty; a null ``training`` as false. Without training rows, all bytes are equally likely.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )

    # As many as there are shuffle partitions, so that a bucket needn't grow with the corpus; odd, so that all bytes of a gram count.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) | 1

    def cut(batches: Iterator[Columns]) -> Iterator[Columns]:
        """Documents with words as numbers, and for each slice its distinct words, and the keys of its words and grams by bucket."""
        slice_no, numbers, uses, grams, size = TaskContext.get().partitionId() << 24, Numbers(), np.zeros(0, np.int64), [], 0

        def slice_rows() -> Columns:
            rows = [(slice_no, "spelled", None, None, None, zstandard.compress(b" ".join(numbers), 1), None)]
            for kind, keys, n in (("words", _word_keys(numbers), uses), ("grams", *_merged(grams))):
                order, ends = _dealt(keys, buckets)
                for bucket, (begin, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    if end > begin:
                        own = order[begin:end]
                        rows.append((slice_no, kind, bucket, None, None, _packed_keys(keys[own]), _packed(n[own].astype("<u8"))))
            return by_column(columns, rows)

        for batch in batches:
            tokens, trains = [[*_normal(t), END] for t in batch["text"]], batch["training"]
            grams += _distinct([_joined(t) for t in tokens], trains)
            if sum(len(g) for g, _ in grams[1:]) > max(_MERGED_AT, len(grams[0][0])):
                grams = [_merged(grams)]  # else a slice would hold most grams many times
            coded = []
            for words in tokens:
                coded.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += sum(map(len, words))
            known = [own for own, counts in zip(coded, trains, strict=True) if counts]
            before, uses = uses, np.bincount(np.concatenate([*known, np.zeros(0, np.int64)]), minlength=len(numbers))
            uses[: len(before)] += before
            yield by_column(columns, [
                (slice_no, "text", None, doc_id, counts, _packed(own.astype("<u4")), None)
                for doc_id, counts, own in zip(batch["doc_id"], trains, coded, strict=True)
            ])
            if size >= _SLICE_BYTES:
                yield slice_rows()
                slice_no, numbers, uses, grams, size = slice_no + 1, Numbers(), np.zeros(0, np.int64), [], 0
        if numbers:
            yield slice_rows()

    schema = f"slice bigint, kind string, bucket int, doc_id {id_type}, training boolean, payload binary, uses binary"
    columns = [c.split()[0] for c in schema.split(", ")]
    cut_up = materialize(map_columns(rows, cut, schema, at_once=_TEXTS), "scored-slices")

    def count_words(rows: pa.Table) -> pa.Table:
        """Counts over all slices of one bucket's words, for each slice; the first row also says how many words are known and their sum."""
        _, n, place = _total(rows["payload"].to_pylist(), rows["uses"].to_pylist())
        ends = np.cumsum([len(_unpacked(u)) for u in rows["uses"].to_pylist()])
        rest = [0] * (len(ends) - 1)
        return pa.table({
            "slice": rows["slice"], "kind": rows["kind"], "bucket": rows["bucket"],
            "payload": [_packed(n[p]) for p in np.split(place, ends[:-1])],
            "known": [int(np.count_nonzero(n)), *rest], "total": [int(n.sum()), *rest],
        })

    def count_grams(rows: pa.Table) -> pa.Table:
        grams, n, _ = _total(rows["payload"].to_pylist(), rows["uses"].to_pylist())
        return pa.table({"gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        """One bucket's grams of each slice, with their probabilities."""
        table, log_p = GramTable(known["gram"].to_numpy().astype(np.uint64)), known["log_p"].to_numpy()
        found = [_packed(log_p[table.find(_unpacked_keys(k))]) for k in rows["payload"].to_pylist()]
        return pa.table({**{c: rows[c] for c in ("slice", "kind", "bucket", "payload")}, "logs": pa.array(found, pa.binary())})

    packed = "slice bigint, kind string, bucket int, payload binary"
    words, grams = (cut_up.filter(F.col("kind") == kind).select("slice", "kind", "bucket", "payload", "uses") for kind in ("words", "grams"))
    counted = materialize(words.groupBy("bucket").applyInArrow(count_words, f"{packed}, known bigint, total bigint"), "word-counts")
    distinct, total = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("known", "total")]).first()
    unit = np.log10(total + 0.1 * (distinct + 1))
    logs = log10_probabilities(grams.groupBy("bucket").applyInArrow(count_grams, "gram bigint, n bigint"))
    same_bucket = logs.groupBy((F.shiftright("gram", 8) % buckets).cast("int").alias("bucket"))
    scored = grams.drop("uses").groupBy("bucket").cogroup(same_bucket).applyInArrow(look_up, f"{packed}, logs binary")

    def add_up(rows: pa.Table) -> pa.Table:
        """Scores of one slice's documents, from its words, their counts and the probabilities of its grams."""
        of = {kind: rows.filter(pc.equal(rows["kind"], kind)).sort_by("bucket") for kind in ("spelled", "words", "grams", "text")}
        words = zstandard.decompress(of["spelled"]["payload"][0].as_py()).split(b" ")
        n = np.empty(len(words), np.int64)
        n[_dealt(_word_keys(words), buckets)[0]] = np.concatenate([_unpacked(c) for c in of["words"]["payload"].to_pylist()])
        log_p = np.log10(n + 0.1) - unit
        found = GramTable(np.concatenate([_unpacked_keys(k) for k in of["grams"]["payload"].to_pylist()]))
        logs, out = np.concatenate([_unpacked(p, "<f8") for p in of["grams"]["logs"].to_pylist()]), []
        for batch in of["text"].select(["doc_id", "training", "payload"]).to_batches(max_chunksize=_TEXTS):
            coded = [_unpacked(t, "<u4") for t in batch["payload"].to_pylist()]
            scores = np.zeros(len(coded))
            for numbers, pieces in _pieces([_joined([words[i] for i in own.tolist()]) for own in coded]):
                grams, owner = _grams(pieces)
                np.add.at(scores, numbers, np.bincount(owner, logs[found.find(grams)], minlength=len(pieces)))
            out.append(pa.table({
                "doc_id": batch["doc_id"], "training": batch["training"], "n_tokens": [len(own) for own in coded],
                "n_known": [int(np.count_nonzero(n[own])) for own in coded], "train_tokens": [total] * len(coded),
                "base_score": [float(log_p[own].sum()) for own in coded], "score": scores,
            }))
        return pa.concat_tables(out)

    texts = cut_up.filter(F.col("kind").isin("text", "spelled")).drop("uses")
    parts = texts.unionByName(counted.drop("known", "total"), allowMissingColumns=True).unionByName(scored, allowMissingColumns=True)
    return parts.groupBy("slice").applyInArrow(add_up, (
        f"doc_id {id_type}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ))
