"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Encoding runs in three steps:

1. Texts are cut into words. A slice of documents keeps each of its distinct words once, and
   its texts as word numbers.
2. The slices' words are dealt by hash, so that a word meets all its copies in one place and is
   encoded there once.
3. The ids return to their slice, in the order of the word numbers, and replace them.

Words travel in packed groups, one row per slice and hash bucket, so even the most frequent word
is one entry per slice. No table of the whole vocabulary is ever in one place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, Numbers, by_column, map_columns
from emberflow.llm.bpe_words import WordEncoder
from emberflow.sources.tables import materialize

SLICE_CHARS = 24_000_000
BUCKETS = 128
_MOST_WORDS = 1 << 20
_BATCH_BYTES = 4_000_000
# White space by Unicode; a word is any white space and what follows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PACKED = "slice bigint, bucket int, doc_id {id_type}, n int, payload binary"


def _pack(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def _unpack(data: bytes) -> bytes:
    return zstandard.decompress(data)


def _planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as all their first bytes, all their second ones and so on; small numbers pack well so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes, n: int, offset: int = 0) -> np.ndarray:
    return np.frombuffer(data, np.uint8, 4 * n, offset).reshape(4, n).T.copy().view("<u4").ravel().astype(np.int64)


def encode_texts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 32-bit little-endian) of every row's whole text.

    ``with_decoded`` adds ``decoded``, which ``decode_ids`` makes of the ids, without sending them to another Python worker.

    The ids are those of the tokenizer file without added start or end tokens. A null text counts as empty
    and gives no ids; repeated and null document ids keep a row each; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    packed = _PACKED.format(id_type=id_type)
    dtype = WordEncoder(tokenizer_file).dtype
    pieces = piece_bytes(tokenizer_file) if with_decoded else []
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[Columns]) -> Iterator[Columns]:
        slice_no = TaskContext.get().partitionId() << 24

        def finish() -> Columns:
            # Frequent words get small numbers.
            words, uses = list(numbers), np.bincount(np.concatenate([*coded, np.zeros(0, np.int64)]), minlength=len(numbers))
            by_use = np.argsort(-uses, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[by_use] = np.arange(len(words))
            raw = [words[i].encode() for i in by_use]
            bucket = np.array([zlib.crc32(w) % BUCKETS for w in raw], np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.cumsum(np.bincount(bucket, minlength=BUCKETS))
            rows = [(slice_no, -1, d, len(t), _pack(_planes(rank[t]))) for d, t in zip(doc_ids, coded, strict=True)]
            for b, (begin, end) in enumerate(zip([0, *ends], ends, strict=False)):
                if end > begin:
                    own = order[begin:end]  # ascending, so the gaps between them are small
                    mine = [raw[i] for i in own]
                    lengths = np.fromiter(map(len, mine), np.int64, len(mine))
                    payload = _planes(np.diff(own, prepend=0)) + _planes(lengths) + b"".join(mine)
                    rows.append((slice_no, b, None, end - begin, _pack(payload)))
            return by_column(["slice", "bucket", "doc_id", "n", "payload"], rows)

        numbers, doc_ids, coded, size = Numbers(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = _WORDS.findall(text)
                doc_ids.append(doc_id)
                coded.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(text)
                if size >= SLICE_CHARS:
                    yield finish()
                    slice_no, numbers, doc_ids, coded, size = slice_no + 1, Numbers(), [], [], 0
        if doc_ids:
            yield finish()

    def encode(batches: Iterator[Columns]) -> Iterator[Columns]:
        encoder = WordEncoder(tokenizer_file)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            out = []
            for payload, n in zip(batch["payload"], batch["n"], strict=True):
                data = _unpack(payload)
                ends = (np.cumsum(_from_planes(data, n, 4 * n)) + 8 * n).tolist()
                words = [data[a:b] for a, b in zip([8 * n, *ends], ends, strict=False)]
                if len(known) > _MOST_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update(zip(new, encoder.encode([w.decode() for w in new]), strict=True))
                ids = [known[w] for w in words]
                lengths = np.array([len(i) // encoder.dtype.itemsize for i in ids])
                out.append(_pack(data[: 4 * n] + _planes(lengths) + b"".join(ids)))
            yield batch | {"payload": out}

    def replace(batches: Iterator[Columns]) -> Iterator[Columns]:
        current, numbers, lengths, ids, begins = None, [], [], [], None
        table_of_pieces, doc_ids, out, held = np.array(pieces, object), [], [], 0

        def finish() -> Columns:
            decoded = {"decoded": [_text(i, table_of_pieces) for i in out]} if with_decoded else {}
            return {"doc_id": doc_ids, "ids": out} | decoded

        for batch in batches:
            for slice_no, bucket, doc_id, n, payload in zip(*batch.values(), strict=True):
                if slice_no != current:
                    current, numbers, lengths, ids, begins = slice_no, [], [], [], None
                data = _unpack(payload)
                if bucket >= 0:
                    numbers.append(np.cumsum(_from_planes(data, n)))
                    lengths.append(_from_planes(data, n, 4 * n))
                    ids.append(np.frombuffer(data, dtype, offset=8 * n))
                    continue
                if begins is None:
                    none = np.zeros(0, np.int64)
                    place, came = np.argsort(np.concatenate([*numbers, none])), np.concatenate([*lengths, none])
                    size, begins = came[place], (np.cumsum(came) - came)[place]
                    table = np.concatenate([*ids, np.zeros(0, dtype)])
                words = _from_planes(data, n)
                counts = size[words]
                shift = begins[words] - (np.cumsum(counts) - counts)
                doc_ids.append(doc_id)
                out.append(table[np.repeat(shift, counts) + np.arange(counts.sum())].astype("<u4").tobytes())
                held += len(out[-1])
                if held >= _BATCH_BYTES:
                    yield finish()
                    doc_ids, out, held = [], [], 0
        if out:
            yield finish()

    cut_up = materialize(map_columns(texts, cut, packed), "word-slices")
    words = map_columns(cut_up.filter("bucket >= 0").repartition("bucket"), encode, packed)
    # Within a slice, the word ids come before the texts that need them.
    back = words.withColumn("text_row", F.lit(0)).unionByName(cut_up.filter("bucket < 0").withColumn("text_row", F.lit(1)))
    placed = back.repartition("slice").sortWithinPartitions("slice", "text_row", "bucket").drop("text_row")
    return map_columns(placed, replace, f"doc_id {id_type}, ids binary" + ", decoded string" * with_decoded)


def _text(ids: bytes | None, pieces: np.ndarray) -> str:
    """Text of packed ids, given the bytes of each and an empty entry after the last."""
    return b"".join(pieces[np.minimum(np.frombuffer(ids or b"", "<u4"), len(pieces) - 1)]).decode("utf-8", "replace")


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of byte-level ``ids_col`` (unsigned 32-bit little-endian), special
    tokens included.

    Each id is its piece's place in an array. The array of pieces is as large as the vocabulary, which no
    corpus changes, so every task gets a copy. Null ids give an empty text, bytes that aren't UTF-8 give replacement
    characters, and an id outside the vocabulary gives nothing.
    """
    known = piece_bytes(tokenizer_file)

    def decode(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = np.array(known, object)
        for ids in column:
            yield pd.Series([_text(i, pieces) for i in ids], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")(F.col(ids_col)))


def piece_bytes(tokenizer_file: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, and an empty entry after the last."""
    tokenizer = WordEncoder(tokenizer_file).tokenizer
    # Byte-level vocabularies write visible bytes as themselves and the others from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values()) + 2)
    for piece, i in tokenizer.get_vocab(with_added_tokens=True).items():
        pieces[i] = special[i].encode() if i in special else bytes(byte_of[c] for c in piece)
    return pieces
