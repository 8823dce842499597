"""Why a boosted model predicts what it predicts: exact Shapley values of its inputs.

If only some features are known, a tree follows a row's value at splits on these and
averages both branches elsewhere, weighted by its training rows.  A leaf's share in that
average is a product with one factor for each feature on its path: whether the row's value
leads to the leaf if the feature is known, and the share of training rows that took the
same turns if not.  For a product, the mean over all orders in which features become known
is an integral over a polynomial, which a few points give exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.models import pipeline as P


@dataclass
class Leaf:
    """What a leaf adds to a prediction, and for each feature on its path the range
    ``low < value <= high`` that leads to it and the share of training rows in it."""

    value: float
    turns: dict[int, tuple[float, float, float]]


def _leaves(nodes: dict, weight: float, at: int = 0, turns: dict | None = None) -> list[Leaf]:
    node, turns = nodes[at], turns or {}
    if node["leftChild"] < 0:
        return [Leaf(weight * node["prediction"], turns)]
    feature, (border,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    low, high, share = turns.get(feature, (-np.inf, np.inf, 1.0))
    found = []
    for child, bounds in ((node["leftChild"], (low, min(high, border))), (node["rightChild"], (max(low, border), high))):
        part = share * nodes[child]["rawCount"] / node["rawCount"]
        found += _leaves(nodes, weight, child, {**turns, feature: (*bounds, part)})
    return found


def model_leaves(spark: SparkSession, model: PipelineModel, path: str) -> list[Leaf]:
    """The leaves of all trees of a boosted model.  Its stored form, written to ``path``,
    tells how many training rows reached each node."""
    trees = model.stages[-1]
    trees.write().save(path)
    nodes: dict[int, dict] = {}
    for r in spark.read.parquet(f"{path}/data").collect():
        nodes.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    return [leaf for tree, weight in enumerate(trees.treeWeights) for leaf in _leaves(nodes[tree], weight)]


def base_value(leaves: Sequence[Leaf]) -> float:
    """The prediction if no feature is known."""
    return float(sum(leaf.value * np.prod([share for *_, share in leaf.turns.values()]) for leaf in leaves))


def shapley_values(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """For each row and feature, how much the feature raises or lowers the prediction."""
    found = np.zeros(rows.shape)
    for leaf in leaves:
        points, weights = np.polynomial.legendre.leggauss(len(leaf.turns) // 2 + 1)
        points, weights = (points + 1) / 2, weights / 2  # from 0 to 1
        leads = {f: ((rows[:, f] > low) & (rows[:, f] <= high)).astype(float) for f, (low, high, _) in leaf.turns.items()}
        factors = {f: share * (1 - points) + leads[f][:, None] * points for f, (*_, share) in leaf.turns.items()}
        product = np.prod(list(factors.values()), axis=0) * weights if factors else None
        for f, (*_, share) in leaf.turns.items():
            found[:, f] += leaf.value * (leads[f] - share) * (product / factors[f]).sum(axis=1)
    return found


def explained(model: PipelineModel, leaves: Sequence[Leaf], rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``rows`` with ``prediction``, ``base`` and ``contributions`` by name of the input."""
    @F.pandas_udf("array<double>")
    def contributions(features: pd.Series) -> pd.Series:
        return pd.Series(list(shapley_values(leaves, np.stack(features)))) if len(features) else features

    return model.transform(rows).select(
        *rows.columns, P.PREDICTION, F.lit(base_value(leaves)).alias("base"),
        F.map_from_arrays(F.array(*map(F.lit, inputs)), contributions(vector_to_array(P.FEATURES))).alias("contributions"))
