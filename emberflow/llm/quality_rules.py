"""A quality classifier of weighted rules over text statistics.

Shallow trees, grown on labelled documents, propose rules: each path from a root to a node is a conjunction of
comparisons. A logistic regression with a lasso penalty weighs the rules and drops most of them. The rest is compiled into
one column expression, so scoring a corpus is a projection that Spark generates code for.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.batches import sparing

MOST_TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO = 30, 3, 0.002
STATISTICS = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share", "line_share",
    "sentence_share", "repeated_share",
)

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, whether above, threshold), all of which must hold

# Kinds of bytes: 1 upper case, 2 digit, 3 symbol, 4 ! or ?, 5 newline, 6 full stop; bytes of other scripts are letters.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~", b"!?", b"\n", b"."), 1):
    _KINDS[list(_bytes)] = _kind


def _statistics(text: bytes | None) -> tuple[float, ...]:
    words = (text or b"").split()
    n, size = max(1, len(words)), max(1, len(text or b""))
    kinds = np.bincount(_KINDS[np.frombuffer(text or b"", np.uint8)], minlength=7)
    return (
        np.log1p(len(words)), size / n, kinds[1] / size, kinds[2] / size, kinds[3] / size, kinds[4] / size,
        kinds[5] / n, kinds[6] / n, sum(map(eq, words, words[1:])) / n,
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``_stats`` with ``STATISTICS`` of the whole text; null counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_statistics, texts)), columns=STATISTICS, dtype=float)

    return docs.withColumn("_stats", statistics(F.col(text_col).cast("binary")))


def _paths(node, names: list[str], before: Rule = ()) -> list[Rule]:
    """Rules of all nodes below a tree's node."""
    if node.subtreeDepth() == 0:
        return []
    split = node.split()
    name, threshold = names[split.featureIndex()], float(split.threshold())
    out = []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rule = (*before, (name, above, threshold))
        out += [rule, *_paths(child, names, rule)]
    return out


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, above, threshold in rule:
        value = F.col(f"_stats.{name}")
        out = out & ((value > threshold) if above else (value <= threshold))
    return out


@dataclass
class RuleEnsemble:
    """Rules with their weights; ``bias`` is the log odds of a text that meets none."""

    bias: float
    weights: dict[Rule, float]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``quality_score``, from 0 to 1, for the whole ``text_col``."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))

        @sparing("_stats")
        def scored(rows: DataFrame) -> DataFrame:
            return with_statistics(rows, text_col).withColumn("quality_score", 1 / (1 + F.exp(-total))).drop("_stats")

        return scored(docs)


def _lasso(met: np.ndarray, label: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    mean, scale = met.mean(axis=0), met.std(axis=0) + 1e-9
    x = np.hstack([(met - mean) / scale, np.ones((len(met), 1))])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    now = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - label) / len(x)
        moved = ahead - rate * gradient
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(0, np.abs(moved[:-1]) - rate * penalty)
        ahead, now = moved + step / (step + 3) * (moved - now), moved
    weights = now[:-1] / scale
    return float(now[-1] - weights @ mean), weights


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text", key_col: str = "doc_id"
) -> RuleEnsemble:
    """Fit rules to the texts of ``docs`` whose ``key_col`` has a label of 0 or 1 in ``labels``.

    At most ``MOST_TRAINING_ROWS`` labels are used, those with the smallest hash of ``key_col``, and as many texts: more would not change
    rules this coarse, and so many statistics fit on the driver. They are chosen before any text is read, and texts are not shuffled. With one label only,
    or no row, the score is the share of label 1 (0.5 without rows).
    """
    label = F.col(label_col).cast("double").alias("label")
    order = [F.xxhash64(key_col), key_col, "label"]
    chosen = labels.filter(F.col(label_col).isin(0, 1)).select(key_col, label).orderBy(*order).limit(MOST_TRAINING_ROWS)
    texts = with_statistics(docs.select(key_col, text_col).join(F.broadcast(chosen), key_col), text_col)
    sample = texts.select(key_col, "label", "_stats").orderBy(*order, "_stats").limit(MOST_TRAINING_ROWS).select("label", "_stats.*").toPandas()
    ones, total = sample["label"].sum(), len(sample)
    if ones in (0, total):
        share = min(max(ones / total if total else 0.5, 0.001), 0.999)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    few = docs.sparkSession.createDataFrame(sample).coalesce(1)
    forest = RandomForestClassifier(
        featuresCol="stats", labelCol="label", numTrees=TREES, maxDepth=DEPTH, maxBins=64, featureSubsetStrategy="onethird", seed=7
    ).fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="stats").transform(few))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), list(STATISTICS))})
    met = np.array([
        np.logical_and.reduce([(sample[n] > t) if above else (sample[n] <= t) for n, above, t in rule]) for rule in rules
    ], float).T
    bias, weights = _lasso(met, sample["label"].to_numpy(), LASSO)
    return RuleEnsemble(bias, {r: float(w) for r, w in zip(rules, weights, strict=True) if w})
