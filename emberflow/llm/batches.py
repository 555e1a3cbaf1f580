"""Python over Arrow batches, with exact values.

pandas turns a column of integers with a null into doubles, which changes ids above 2**53. These
batches hold plain Python values or whatever arrays the function makes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, list]


def map_columns(
    rows: DataFrame, function: Callable[[Iterator[Columns]], Iterator[Columns]], schema: str, at_once: int | None = None
) -> DataFrame:
    """``rows.mapInArrow`` for a function from batches of column lists to batches of columns, of ``at_once`` rows at most if given."""
    struct = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(struct)
        for columns in function(part.to_pydict() for b in batches for part in _parts(b, at_once)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow
            )

    return rows.mapInArrow(run, struct)


def _parts(batch: pa.RecordBatch, at_once: int | None) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, at_once) for i in range(0, len(batch), at_once)) if at_once else iter([batch])


def sparing(*names: str) -> Callable:
    """For operators that add columns of these names while they work: the input's own such columns pass through unchanged."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            hidden = {c: f"{c}_{i}_of_input" for i, c in enumerate(docs.columns) if c.lower() in names}
            done = operator(docs.withColumnsRenamed(hidden), *args, **kwargs)
            return done.withColumnsRenamed({new: old for old, new in hidden.items()})

        return run

    return wrap


def by_column(names: list[str], rows: list[tuple]) -> Columns:
    """Rows as column lists."""
    return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {n: [] for n in names}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        return number
