"""Approximate search for the largest inner products, through a vantage-point tree per shard.

Each inner node splits its vectors at the median distance to a vantage point.  A query goes down its own
side first.  It skips the other side if the gap to it, times ``relax``, exceeds the distance of its k-th best so far.  By
the triangle inequality a factor of one never skips a better vector; larger factors skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm import vectors as vec

SHARD_ROWS = 8192
LEAF_ROWS = 256


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> tuple | np.ndarray:
    """A leaf's rows, or a vantage point, its median distance, and the trees within and beyond it."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= LEAF_ROWS:
        return rows
    far = ((points[rows] - points[rows[0]]) ** 2).sum(axis=1).argmax()
    vantage = points[rows[far]]
    apart = np.sqrt(((points[rows] - vantage) ** 2).sum(axis=1))
    half = len(rows) // 2
    order = np.argpartition(apart, half)
    return vantage, apart[order[half]], build_tree(points, rows[order[:half]]), build_tree(points, rows[order[half:]])


class TreeSearch:
    """Search a batch of queries in one tree together, keeping each query's best ``k``."""

    def __init__(self, v: np.ndarray, ids: np.ndarray, queries: np.ndarray, asked: np.ndarray, longest: float, k: int, relax: float):
        self.v, self.ids, self.queries, self.asked, self.k, self.relax = v, ids, queries, asked, k, relax
        self.reach = (queries ** 2).sum(axis=1) + longest ** 2
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.visit(build_tree(vec.lifted(v, longest)), np.arange(len(queries)))

    def visit(self, tree: tuple | np.ndarray, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(tree, np.ndarray):
            scores = self.queries[rows] @ self.v[tree].T
            scores[self.asked[rows][:, None] == self.ids[tree]] = -np.inf
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            ids = np.concatenate([self.found[rows], np.broadcast_to(self.ids[tree], (len(rows), len(tree)))], axis=1)
            row, col = vec.best(scores, ids, self.k)
            place = np.arange(len(row)) - np.searchsorted(row, row)
            self.scores[rows[row], place], self.found[rows[row], place] = scores[row, col], ids[row, col]
            return
        vantage, middle, within, beyond = tree
        apart = np.sqrt(np.maximum(self.reach[rows] - 2 * self.queries[rows] @ vantage[:-1], 0))
        inner = apart <= middle
        self.visit(within, rows[inner])
        self.visit(beyond, rows[~inner])
        worst = np.sqrt(np.maximum(self.reach[rows] - 2 * self.scores[rows, -1], 0))
        open_ = np.abs(apart - middle) * self.relax <= worst + 1e-9
        self.visit(beyond, rows[inner & open_])
        self.visit(within, rows[~inner & open_])


def search_trees(vectors: DataFrame, every: int, k: int, relax: float = 1.5) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``.  Every vector is in a tree; shards hold some
    ``SHARD_ROWS``.  ``relax`` of one gives exact results.  Ties go to the smaller vec_id; with fewer candidates all are
    returned.  Zero vectors and rows that ``vectors.valid`` leaves out take no part.
    """
    rows = vec.valid(vectors).where(F.exists("v", lambda x: x != 0))
    sums = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)), F.count("*"),
                    F.count(F.when(F.col("vec_id") % every == 0, 1))).first()
    longest, shards, slices = float(np.sqrt(sums[0] or 0)), max(1, -(-sums[1] // SHARD_ROWS)), max(1, -(-sums[2] // (4 * vec.QUERY_ROWS)))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = asked["query_id"].to_numpy()
        done = TreeSearch(vec.matrix(stored["v"]), stored["vec_id"].to_numpy(), vec.matrix(asked["v"]), ids, longest, k, relax)
        row, col = np.nonzero(done.scores > -np.inf)
        return pa.table({"query_id": ids[row], "vec_id": done.found[row, col], "score": done.scores[row, col]})

    def dealt(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = (rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "v", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"))
             .withColumn("shard", dealt(shards)))
    stored = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards))).withColumn("slice", dealt(slices))
    return vec.merged(asked.groupBy("shard", "slice").cogroup(stored.groupBy("shard", "slice")).applyInArrow(search, vec.FOUND), k)
