"""Exact search for the largest inner products, through distances to pivots.

Vectors are keyed by their nearest pivot and their distance to it, and stored by annulus.  A query first looks
into the nearest annuli that hold enough vectors.  The scores found there and the triangle inequality rule out
annuli around every pivot; the query visits the others.  Queries and annuli meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm import vectors as vec
from sitelens.llm.tables import written

PIVOTS = 16
RINGS = 8
SAMPLE = 2048
BLOCK_ROWS = 4096


def _keys(v: np.ndarray, pivots: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Annulus of each lifted vector and its distance to that annulus's pivot."""
    apart = np.sqrt(np.maximum((v ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * v @ pivots.T, 0))
    near = apart.argmin(axis=1)
    distance = apart[np.arange(len(v)), near]
    return near * RINGS + (distance[:, None] > edges[near]).sum(axis=1), distance


def _index(rows: DataFrame, longest: float) -> tuple[DataFrame, np.ndarray, pd.DataFrame]:
    """Rows with their annulus, the pivots, and each annulus's size and distances.

    Pivots and annulus edges come from a sample of ``SAMPLE`` vectors, those whose ids hash lowest.
    """
    sample = vec.matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()["v"])
    sample = vec.lifted(sample, longest)
    pivots = sample[:PIVOTS]
    near, distance = _keys(sample, pivots, np.zeros((len(pivots), 0)))
    shares = np.linspace(0, 1, RINGS + 1)[1:-1]
    edges = np.array([np.quantile(distance[near == p * RINGS], shares) for p in range(len(pivots))])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ring, distance = _keys(vec.lifted(vec.matrix(batch["v"]), longest), pivots, edges)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(ring), pa.array(distance)], ["vec_id", "v", "ring", "distance"])

    keyed = written(rows.mapInArrow(key, "vec_id long, v array<double>, ring long, distance double"), "pivot-index")
    rings = keyed.groupBy("ring").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    return keyed, pivots, rings.orderBy("ring").toPandas()  # at most PIVOTS * RINGS rows


def _visits(queries: DataFrame, pivots: np.ndarray, rings: pd.DataFrame, longest: float, k: int, first: bool) -> DataFrame:
    """The annuli that each query visits: first the nearest with over ``k`` vectors; later those not ruled out."""
    at, n, low, high = (rings[c].to_numpy() for c in ("ring", "n", "low", "high"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = vec.matrix(batch["v"])
            squares = (q ** 2).sum(axis=1)[:, None]
            apart = np.sqrt(np.maximum(squares + longest ** 2 - 2 * q @ pivots[:, :-1].T, 0))[:, at // RINGS]
            gap = np.maximum(np.maximum(low - apart, apart - high), 0)
            order = np.argsort(gap, axis=1, kind="stable")
            seen = np.cumsum(n[order], axis=1) - n[order]
            chosen = np.zeros(gap.shape, bool)
            np.put_along_axis(chosen, order, seen <= k, axis=1)
            if not first:
                least = batch["least"].to_numpy(zero_copy_only=False)[:, None]
                most = (squares + longest ** 2 - gap ** 2) / 2
                chosen = ~chosen & ~(most + 1e-9 * (squares + longest ** 2) < least)
            row, ring = np.nonzero(chosen)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(row)), batch["v"].take(pa.array(row)), pa.array(at[ring])],
                                             ["query_id", "v", "ring"])

    return queries.mapInArrow(visit, "query_id long, v array<double>, ring long")


def _meet(visits: DataFrame, keyed: DataFrame, rings: pd.DataFrame, n_queries: int, k: int) -> DataFrame:
    """Each visit's best vectors.  Large annuli and many queries are split, so that both sides of a block are bounded."""
    slices = -(-n_queries // vec.QUERY_ROWS)
    spark = visits.sparkSession
    parts = spark.createDataFrame([(int(r), int(-(-n // BLOCK_ROWS))) for r, n in zip(rings["ring"], rings["n"])], "ring long, parts int")

    def score(visiting: pa.Table, stored: pa.Table) -> pa.Table:
        ids, asked = stored["vec_id"].to_numpy(), visiting["query_id"].to_numpy()
        if not len(ids) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        scores = vec.matrix(visiting["v"]) @ vec.matrix(stored["v"]).T
        scores[asked[:, None] == ids] = -np.inf
        row, col = vec.best(scores, ids, k)
        return pa.table({"query_id": asked[row], "vec_id": ids[col], "score": scores[row, col]})

    asked = (visits.join(F.broadcast(parts), "ring").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices))).drop("parts"))
    stored = (keyed.join(F.broadcast(parts), "ring").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))).select("vec_id", "v", "ring", "part", "slice"))
    keys = ("ring", "part", "slice")
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(score, vec.FOUND)


def search_exact(vectors: DataFrame, every: int, k: int, quantum: int | None = None) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``.  With ``quantum``, component x counts as
    floor(quantum * x), and scores are whole numbers.  Ties go to the smaller vec_id; with fewer candidates all are
    returned.  Rows that ``vectors.valid`` leaves out take no part; rows that share an id don't find each other.
    """
    rows = vec.valid(vectors)
    if quantum:
        rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * quantum).cast("double")))
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    queries = rows.where(F.col("vec_id") % every == 0)
    if longest is None:
        return vec.merged(rows.sparkSession.createDataFrame([], vec.FOUND), k)
    longest = float(np.sqrt(longest))
    keyed, pivots, rings = _index(rows, longest)
    n = queries.count()
    if not n:
        return vec.merged(rows.sparkSession.createDataFrame([], vec.FOUND), k)
    near = written(vec.merged(_meet(_visits(queries, pivots, rings, longest, k, True), keyed, rings, n, k), k), "nearest-annuli")
    least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("least"))
    left = queries.join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(float("-inf"), "least")
    rest = _meet(_visits(left, pivots, rings, longest, k, False), keyed, rings, n, k)
    return vec.merged(near.select("query_id", "vec_id", "score").union(rest), k)
