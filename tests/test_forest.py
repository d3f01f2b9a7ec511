import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from sitelens.ml.forest import forest_importances, split_gains


def _gains(x, y, w, depth):
    """Split one node after the other, trying every feature and value."""
    out, best = np.zeros(x.shape[1]), (0.0, None, None)
    sse = lambda m: (w[m] * (y[m] - np.average(y[m], weights=w[m])) ** 2).sum()
    if depth == 0 or (y == y[0]).all():
        return out
    for f in range(x.shape[1]):
        for v in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= v
            gain = sse(np.full(len(y), True)) - sse(left) - sse(~left)
            if gain > best[0] + 1e-9:
                best = gain, f, left
    if best[1] is not None:
        out[best[1]] += best[0]
        for side in (best[2], ~best[2]):
            out += _gains(x[side], y[side], w[side], depth - 1)
    return out


@pytest.mark.parametrize("depth", [1, 3, 30])
def test_levels_split_as_single_nodes_do(depth):
    rng = np.random.default_rng(3)
    x, w = np.round(rng.normal(size=(150, 3)), 1), rng.integers(1, 4, 150).astype(float)
    y = x[:, 0] + 0.3 * x[:, 1] ** 2 + rng.normal(0, 0.2, 150)
    assert np.allclose(split_gains(x, y - y.mean(), w, depth), _gains(x, y, w, depth), rtol=1e-6)


def test_trees_grown_in_two_parts_weigh_features_alike(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 25, (3000, 3)).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(r[0] + 0.5 * r[1])) for r in x] + [(None, 1.0, 1.0, 1.0)],
                                 "a double, b double, c double, y double")
    whole = forest_importances(rows, ["a", "b", "c"], "y", trees=4)
    parts = forest_importances(rows, ["a", "b", "c"], "y", trees=4, leaf_rows=500)
    assert abs(sum(whole) - 1) < 1e-9 and np.allclose(whole, parts, atol=0.01)
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows.dropna())
    tree = DecisionTreeRegressor(labelCol="y", maxDepth=30).fit(data)
    assert np.allclose(whole, tree.featureImportances.toArray(), atol=0.03)
