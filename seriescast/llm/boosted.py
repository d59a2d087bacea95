"""Gradient-boosted trees fitted by Spark and applied as plain column expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import written


@dataclass
class BoostedTrees:
    """Weighted regression trees over named features.

    A tree is a number, or ``(feature, threshold, at most, above)``.  As a
    column expression the model can score the elements of an array within
    their row, so candidates need not be exploded and grouped again.
    """

    trees: list[tuple[float, float | tuple]] = field(default_factory=list)

    def probability(self, feature: Callable[[str], Column]) -> Column:
        def grow(node: float | tuple) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            name, threshold, low, high = node
            return F.when(feature(name) <= threshold, grow(low)).otherwise(grow(high))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + F.lit(weight) * grow(tree)
        return 1 / (1 + F.exp(-2 * margin))


def fit_boosted_trees(sample: DataFrame, features: list[str], label: str, trees: int = 12,
                      depth: int = 4) -> BoostedTrees:
    """Fit on the rows of ``sample`` with a 0/1 ``label`` and no null feature.

    With rows of one label only, the model is a constant for that label; with
    none it is 0.5 everywhere.
    """
    known = written(sample.select(F.col(label).cast("double").alias("label"), *(
        F.col(name).cast("double").alias(name) for name in features)).dropna(), "training-rows")
    seen = [row["label"] for row in known.select("label").distinct().collect()]
    if len(seen) < 2:
        return BoostedTrees([(1.0, 4 * seen[0] - 2)] if seen else [])
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(known)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, minInstancesPerNode=5, stepSize=0.3, seed=7).fit(rows)
    lines = iter(model.toDebugString.splitlines())
    weights = [float(w) for w in re.findall(r"Tree \d+ \(weight ([^)]+)\)", model.toDebugString)]
    steps = (line.strip() for line in lines if re.match(r"\s*(If|Predict)", line))
    return BoostedTrees([(weight, _read_tree(steps, features)) for weight in weights])


def _read_tree(steps: Iterator[str], features: list[str]) -> float | tuple:
    """One tree of Spark's printed model, whose branches follow their test in order."""
    step = next(steps)
    if step.startswith("Predict"):
        return float(step.split(":")[1])
    index, threshold = re.search(r"feature (\d+) <= ([^)]+)\)", step).groups()
    return features[int(index)], float(threshold), _read_tree(steps, features), _read_tree(steps, features)
