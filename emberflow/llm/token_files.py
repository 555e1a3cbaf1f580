"""Token files: a corpus as compressed token ids, in the order of its document ids.

Each file is a Parquet file of one range of document ids, so any store that Spark writes to
can hold it and a lost task is simply repeated. A row is a run of whole documents:

``file_no``, ``run_no``
    place of the run; files and runs follow the order of the document ids
``file_offset``, ``n_ids``
    ids in the file before the run, and ids in it
``doc_ids``, ``lengths``
    the run's documents and their numbers of ids
``blocks``
    the ids, in blocks that ``id_coder`` codes independently and guards with a checksum
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, by_column, map_columns
from emberflow.llm.bpe_words import shared_encoder
from emberflow.llm.id_coder import BLOCK_IDS, decode_block, encode_block

RUN_IDS = 4 * BLOCK_IDS
_MOST_WORDS = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to ``path``.

    The vocabulary must split texts at white space and drop it, and have at most 65,536 ids. A null
    text counts as empty; rows with equal ids are ordered by text; null ids come first. An
    empty table gives files without rows. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")
    )

    def pack(batches: Iterator[Columns]) -> Iterator[Columns]:
        encoder = shared_encoder(tokenizer_file)
        if encoder.dtype != np.dtype("<u2"):
            raise ValueError("token files hold ids below 65,536 only")
        end = np.array([end_id], "<u2").tobytes()
        known: dict[bytes, bytes] = {}
        file_no, run_no, offset = TaskContext.get().partitionId(), 0, 0
        doc_ids, coded, size = [], [], 0

        def run() -> Columns:
            ids = np.frombuffer(b"".join(coded), "<u2")
            blocks = [encode_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            lengths = [len(c) // 2 for c in coded]
            return by_column(names, [(file_no, run_no, offset, len(ids), doc_ids, lengths, blocks)])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = text.split()  # of bytes: at ASCII white space only
                if new := [w for w in set(words) if w not in known]:
                    if len(known) > _MOST_WORDS:
                        known.clear()
                        new = list(set(words))
                    known.update(zip(new, encoder.encode([w.decode() for w in new]), strict=True))
                coded.append(b"".join([*map(known.__getitem__, words), end]))
                doc_ids.append(doc_id)
                size += len(coded[-1]) // 2
                if size >= RUN_IDS:
                    yield run()
                    run_no, offset, doc_ids, coded, size = run_no + 1, offset + size, [], [], 0
        if doc_ids:
            yield run()

    schema = (
        f"file_no int, run_no int, file_offset bigint, n_ids bigint, doc_ids array<{id_type}>, "
        "lengths array<bigint>, blocks array<binary>"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_columns(ordered, pack, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (unsigned 32-bit little-endian). A damaged block stops the read.
    """
    runs = spark.read.parquet(path)
    id_type = runs.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per file, so a window over all of them and a broadcast stay small.
    files = runs.groupBy("file_no").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))

    def unpack(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for doc_ids, lengths, blocks, before in zip(*map(batch.get, needed), strict=True):
                ids = np.concatenate([decode_block(b) for b in blocks]).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield {
                    "doc_id": doc_ids,
                    "start": before + begins,
                    "n_tokens": lengths,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)],
                }

    needed = ["doc_ids", "lengths", "blocks", "before"]
    placed = runs.join(F.broadcast(starts), "file_no").withColumn("before", F.col("file_start") + F.col("file_offset"))
    return map_columns(placed.select(*needed), unpack, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
