"""How likely a rule hit is to be confirmed, learned from recorded verdicts.

A decision tree over temperature, humidity and smoke. Spark counts the verdicts in cells between quantiles of the measures, and the tree is grown on
these counts, whose number doesn't depend on that of the hits. It becomes a column expression, or a scorer for live confirmation.
"""

from __future__ import annotations

import json
import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.readings import MEASURES, above

# The scorer travels to executors by value, so that they need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = {"temperature": 32, "humidity": 32, "smoke": 128}
LEAST_HITS = 20  # in a leaf
_PRIOR_HITS = 2.0


def _grow(cells: np.ndarray, counts: np.ndarray, limits: list[list[float]], share: float) -> dict:
    """A tree over ``cells`` (a bin number for each measure) with their ``counts`` of rejected and confirmed hits."""
    rejected, confirmed = counts.sum(0).tolist()

    def fit(pair: np.ndarray) -> np.ndarray:
        """Log-likelihood of the verdicts under their own share."""
        total = pair.sum(-1, keepdims=True)
        return (pair * np.log(np.maximum(pair, 1e-9) / np.maximum(total, 1e-9))).sum(-1)

    # A split must gain more than a chance one would.
    best, least_gain = None, 2 + math.log(max(rejected + confirmed, 1))
    for axis in range(len(MEASURES)):
        per_bin = np.stack([np.bincount(cells[:, axis], c, len(limits[axis]) + 1) for c in counts.T], 1)
        low = np.cumsum(per_bin, 0)[:-1]
        high = counts.sum(0) - low
        gain = fit(low) + fit(high) - fit(counts.sum(0))
        gain[(low.sum(1) < LEAST_HITS) | (high.sum(1) < LEAST_HITS)] = 0
        if len(gain) and gain.max() > least_gain:
            least_gain, best = gain.max(), (axis, int(gain.argmax()))
    if best is None:
        return {"probability": (confirmed + _PRIOR_HITS * share) / (rejected + confirmed + _PRIOR_HITS)}
    axis, at = best
    high = cells[:, axis] > at
    return {
        "measure": MEASURES[axis], "limit": limits[axis][at],
        "above": _grow(cells[high], counts[high], limits, share), "else": _grow(cells[~high], counts[~high], limits, share),
    }


def learn_confirmation(hits: DataFrame) -> dict:
    """Tree for hits with the measures and ``confirmed``. Without any hit each chance is a half."""
    finite = [F.when(~F.isnan(m) & (F.abs(m) != math.inf), F.col(m)) for m in MEASURES]
    found = hits.agg(*(F.percentile_approx(v, [i / BINS[m] for i in range(1, BINS[m])], 10_000) for m, v in zip(MEASURES, finite, strict=True))).first()
    limits = [sorted(set(values or ())) for values in found]

    def passed(measure: str, own: list[float]) -> Column:
        among = F.array(*map(F.lit, own)).cast("array<double>")
        return F.size(F.filter(among, lambda limit: (F.col(measure) > limit) & ~F.isnan(measure))).alias(measure)

    bins = [passed(m, own) for m, own in zip(MEASURES, limits, strict=True)]
    counted = hits.select("confirmed", *bins).groupBy(*MEASURES).agg(F.count_if(~F.col("confirmed")), F.count_if("confirmed")).collect()
    table = np.array(counted, np.int64).reshape(-1, 5)
    total = table[:, 3:].sum()
    return _grow(table[:, :3], table[:, 3:], limits, float(table[:, 4].sum() / total) if total else 0.5)


def probability(tree: dict) -> Column:
    """The tree as an expression over the measures; a measure that is NaN is above no limit."""
    if "probability" in tree:
        return F.lit(tree["probability"])
    return F.when(above(F.col(tree["measure"]), tree["limit"]), probability(tree["above"])).otherwise(probability(tree["else"]))


def save_tree(spark: SparkSession, tree: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(tree),)], "tree string").coalesce(1).write.text(path)


def load_tree(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


class LearnedScorer:
    """Confirms a rule hit when the learned chance is above a half; for ``confirm_fire_alerts`` and its stream."""

    def __init__(self, tree: dict) -> None:
        self.tree = tree

    def __call__(self, payload: str) -> str:
        reading, node = json.loads(payload), self.tree
        while "probability" not in node:
            node = node["above" if float(reading[node["measure"]]) > node["limit"] else "else"]
        chance = node["probability"]
        return json.dumps({"confirmed_risk": chance > 0.5, "risk_level": "HIGH", "score": chance})
