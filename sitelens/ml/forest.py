"""Feature importances of a forest whose trees grow until their leaves are pure.

Deep trees have about as many nodes as rows, most of them with a few rows each.  MLlib gathers statistics of all rows
for every node, which suits the top of a tree only.  So MLlib fits the top levels of each tree of a large table, and the rows of each
of its leaves then go to one task, which grows the rest of the tree from them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.session import run_folder
from sitelens.sources.tables import materialize

TIE = 1e-9  # of gains that differ by rounding only, the first feature's smallest value wins


def split_gains(x: np.ndarray, y: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Per feature, how much the splits of a regression tree lower the sum of squared errors.

    All nodes of a level are split at once.  ``orders`` holds the rows by node and value, for each feature.
    """
    gains = np.zeros(x.shape[1])
    orders = [np.argsort(x[:, f], kind="stable") for f in range(x.shape[1])]
    node = np.zeros(len(y), np.int64)
    for _ in range(depth):
        rows = node[orders[0]]
        if not len(rows):
            break
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        at = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rows)]))
        label, w = y[orders[0]], weight[orders[0]]
        total, count = np.add.reduceat(label * w, first), np.add.reduceat(w, first)
        mixed = np.maximum.reduceat(label, first) > np.minimum.reduceat(label, first)
        best, feature, cut = np.zeros(len(first)), np.full(len(first), -1), np.zeros(len(first), np.int64)
        for f, order in enumerate(orders):
            value, w = x[order, f], weight[order]
            ends = np.flatnonzero((at[1:] == at[:-1]) & (value[1:] > value[:-1]) & mixed[at[1:]])
            if not len(ends):
                continue
            sums, counts = np.cumsum(y[order] * w), np.cumsum(w)
            k = at[ends]
            left, n = sums[ends] - (np.cumsum(total) - total)[k], counts[ends] - (np.cumsum(count) - count)[k]
            gain = np.maximum(left ** 2 / n + (total[k] - left) ** 2 / (count[k] - n) - total[k] ** 2 / count[k], 0.0)
            start = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
            top = np.maximum.reduceat(gain, start)
            hits = np.flatnonzero(gain >= (1 - TIE) * np.repeat(top, np.diff(np.r_[start, len(k)])))
            hits = hits[np.unique(k[hits], return_index=True)[1]]
            better = top > best[k[start]] * (1 + TIE)
            nodes = k[start][better]
            best[nodes], feature[nodes], cut[nodes] = top[better], f, ends[hits][better]
        gains += np.bincount(feature[feature >= 0], best[feature >= 0], minlength=len(gains))
        goes_left = np.zeros(len(y), bool)
        for f, order in enumerate(orders):
            goes_left[order[(feature[at] == f) & (np.arange(len(order)) <= cut[at])]] = True
        kept = feature[at] >= 0
        at = at[kept]
        for f, order in enumerate(orders):
            order = order[kept]
            orders[f] = order[np.argsort(2 * at + ~goes_left[order], kind="stable")]
            if f == 0:
                node[order] = 2 * at + ~goes_left[order]
    return gains


def _grow(depth: int):
    """The sums of a leaf's weights and labels, and the gains of the tree that grows from its rows."""
    def grow(rows: pa.Table) -> pa.Table:
        y, weight = (rows[c].to_numpy().astype(float) for c in ("label", "weight"))
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
        mean = np.average(y, weights=weight)
        return pa.table({"weight": [weight.sum()], "label": [mean * weight.sum()], "gains": [split_gains(x, y - mean, weight, depth)]})

    return grow


def _times_drawn(row: Column, tree: int, seed: int) -> Column:
    """How often a row is in a tree's bootstrap sample: a Poisson number of mean 1, by a hash of the row and the tree."""
    odds = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
    u = F.pmod(F.xxhash64(row, F.lit(tree), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return sum((F.when(u >= float(p), 1.0).otherwise(0.0) for p in odds[1:]), F.when(u >= float(odds[0]), 1.0).otherwise(0.0))


def _tree_gains(data: DataFrame, tree: int, seed: int, top: int, depth: int) -> np.ndarray:
    """Gains per feature of one tree, of which MLlib grows the ``top`` levels; at most one row per leaf of these is collected."""
    bag = data.withColumn("weight", _times_drawn(F.col("row"), tree, seed)).where("weight > 0")
    if top:
        model = DecisionTreeRegressor(weightCol="weight", leafCol="leaf", maxDepth=top).fit(bag)
        bag = model.transform(bag)
    else:
        bag = bag.withColumn("leaf", F.lit(0.0))
    leaves = bag.select("leaf", "x", "label", "weight").groupBy("leaf").applyInArrow(
        _grow(depth - top), "weight double, label double, gains array<double>").collect()
    gains = np.sum([leaf["gains"] for leaf in leaves], axis=0) if leaves else np.zeros(1)
    if top and leaves:
        weight, label = (np.array([leaf[c] for leaf in leaves]) for c in ("weight", "label"))
        gains += model.featureImportances.toArray() * ((label ** 2 / weight).sum() - label.sum() ** 2 / weight.sum())
    return gains


def forest_importances(rows: DataFrame, features: Sequence[str], label: str, trees: int = 100, max_depth: int = 30, seed: int = 42,
                       leaf_rows: int = 100_000, parallelism: int = 16) -> list[float]:
    """Impurity-based importance of each feature, summing to 1, in a forest of bootstrapped trees that try every feature at every split.

    Rows with a missing feature are left out.  In tables of more than ``leaf_rows`` rows, MLlib grows as many levels as bring
    the leaves well below that size.
    """
    data = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(rows)
    data = data.select("features", F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(label).cast("double").alias("label"),
                       F.monotonically_increasing_id().alias("row"))
    data = materialize(data, run_folder(rows.sparkSession, "forest"))
    n = data.count()
    top = min(max_depth, math.ceil(math.log2(n / leaf_rows)) + 2) if n > leaf_rows else 0
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        gains = list(pool.map(lambda tree: _tree_gains(data, tree, seed, top, max_depth), range(trees)))
    total = np.sum([g / g.sum() for g in gains if g.sum() > 0] or [np.zeros(len(features))], axis=0)
    return [float(v) for v in total / (total.sum() or 1.0)]
