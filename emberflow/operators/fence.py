"""Keep a filter above the projection that computes its condition.

Catalyst pushes filters down through projections by substituting each alias with its
definition. For conditions derived from a parsed JSON message this copies the whole
parse into the filter several times: the message is parsed once per reference and the
generated code outgrows the JVM method limit. A projection that holds a
non-deterministic column cannot be crossed, so the condition is computed once, in the
projection, and the filter reads the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FENCE = "_fence_partition"


def filter_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """``rows.filter(condition)``, evaluating ``condition`` once per row in place."""
    fenced = rows.withColumn(_FENCE, F.spark_partition_id())
    # Referencing the fence column keeps it from being pruned below the filter.
    return fenced.filter(condition & (F.col(_FENCE) >= 0)).drop(_FENCE)
