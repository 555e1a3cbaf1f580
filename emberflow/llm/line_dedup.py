"""Removal of lines that several documents share.

Only 128-bit hashes of the lines move. They are dealt in ranges of (hash, document), sorted by hash, document
and position, and read as a stream: a line stays in the first document of its hash and goes from all later
ones. A very frequent line spans several ranges; each range then asks only whether the one before
ended with the same hash. What comes back is a compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, by_column, map_columns, sparing
from emberflow.sources.tables import materialize

SPACE = b" \t\n\r\x0b\x0c"


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """For (``doc_id``, ``row_hash``, ``text``): which lines stay.

    Returns ``doc_id``, ``row_hash`` and ``keep`` (zlib-compressed bits, first line highest; lines past its
    end stay) of each row that loses lines. Lines compare without white space at their ends and in lower case (A-Z);
    those of fewer than ``min_chars`` code points always stay. Rows with equal ids are one document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            digests, ids, row_hashes, places = [], [], [], []
            for doc_id, row_hash, text in zip(*batch.values(), strict=True):
                for place, line in enumerate(text.split(b"\n")):
                    key = line.strip(SPACE).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        ids.append(doc_id)
                        row_hashes.append(row_hash)
                        places.append(place)
            both = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            yield {"high": both[:, 0], "low": both[:, 1], "doc_id": ids, "row_hash": row_hashes, "place": places}

    def later(batches: Iterator[Columns]) -> Iterator[Columns]:
        """Lines to drop; the first document of a range's first hash is open until the range before is known."""
        part, begin, current, first = TaskContext.get().partitionId(), None, None, None
        for batch in batches:
            rows = []
            for row in zip(*batch.values(), strict=True):
                if row[:2] != current:
                    current, first = row[:2], row[2]
                    begin = begin or current
                if row[2] != first:
                    rows.append((part, "drop", *row))
                elif current == begin:
                    rows.append((part, "open", *row))
            yield by_column(columns, rows)
        if begin:
            yield by_column(columns, [(part, s, *h, None, 0, 0) for s, h in (("begin", begin), ("end", current))])

    line = f"high bigint, low bigint, doc_id {id_type}, row_hash bigint, place int"
    columns = ["part", "state", "high", "low", "doc_id", "row_hash", "place"]
    lines = docs.select("doc_id", "row_hash", F.col("text").cast("binary").alias("text"))
    lines = map_columns(lines, hashes, line)
    ordered = lines.repartitionByRange("high", "low", "doc_id").sortWithinPartitions("high", "low", "doc_id", "place")
    found = materialize(map_columns(ordered, later, f"part int, state string, {line}"), "repeated-lines")
    # Two rows per range: does its first hash continue the range before?
    edges = found.filter("state in ('begin', 'end')").groupBy("part").agg(
        *(F.max(F.when(F.col("state") == s, F.struct("high", "low"))).alias(s) for s in ("begin", "end"))
    )
    continued = edges.select(
        "part", (F.col("begin") == F.lag("end").over(Window.orderBy("part"))).alias("continued")
    ).filter("continued")
    dropped = found.filter("state = 'drop'").unionByName(
        found.filter("state = 'open'").join(continued, "part", "left_semi")
    )

    @F.pandas_udf("binary")
    def bitmap(places: pd.Series) -> pd.Series:
        def pack(p: np.ndarray) -> bytes:
            keep = np.ones((p.max() + 8) // 8 * 8, np.uint8)
            keep[p] = 0
            return zlib.compress(np.packbits(keep).tobytes())

        return places.map(pack)

    return dropped.groupBy("doc_id", "row_hash").agg(F.collect_list("place").alias("places")).select(
        "doc_id", "row_hash", bitmap("places").alias("keep")
    )


@sparing("_row_hash", "_lost_id", "_lost_hash", "_keep", "_new")
def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop each line of ``min_chars`` or more from all documents but the one of smallest id.

    All columns stay, ``text_col`` holds the kept lines joined by newlines, and ``n_lines`` (before) and
    ``n_dropped`` are added (replacing columns of these names). A null or empty text is one empty line and stays as it is. A null id
    counts as the smallest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_row_hash", F.xxhash64(text))
    short = rows.select(F.col(id_col).alias("doc_id"), F.col("_row_hash").alias("row_hash"), text.alias("text"))
    bitmaps = keep_bitmaps(short, min_chars).select(
        F.col("doc_id").alias("_lost_id"), F.col("row_hash").alias("_lost_hash"), F.col("keep").alias("_keep")
    )
    joined = rows.join(
        bitmaps, (F.col("_row_hash") == F.col("_lost_hash")) & F.col(id_col).eqNullSafe(F.col("_lost_id")), "left"
    )

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def kept(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        out = []
        for whole, keep in zip(texts, keeps, strict=True):
            if keep is None:
                out.append((whole, whole.count("\n") + 1, 0))
                continue
            lines = whole.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
            left = [x for x, stays in zip_longest(lines, bits[: len(lines)], fillvalue=1) if stays]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    done = joined.withColumn("_new", kept(text, F.col("_keep")))
    return done.withColumns({
        text_col: F.when(F.col("_keep").isNull(), F.col(text_col)).otherwise(F.col("_new.text")),
        "n_lines": F.col("_new.n_lines"),
        "n_dropped": F.col("_new.n_dropped"),
    }).drop("_row_hash", "_lost_id", "_lost_hash", "_keep", "_new")
