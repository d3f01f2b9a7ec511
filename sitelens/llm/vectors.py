"""Shared parts of the vector searches: valid rows, the metric for inner products, top lists and their merge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
FOUND = "query_id long, vec_id long, score double"


def valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the vector in double precision, of rows that can take part.

    That leaves out null ids, null or empty vectors, null or non-finite components, and vectors of another length than
    most.  Repeated ids stay, each row for itself.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and size(embedding) > 0").where(fit)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def lifted(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all of them ``longest`` long.

    With a zero in that place of a query, the nearest vector is the one with the largest inner product.
    """
    return np.column_stack([v, np.sqrt(np.maximum(longest ** 2 - (v ** 2).sum(axis=1), 0))])


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest finite scores; ties go to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None]
        row, col = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, col = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[row, col] if ids.ndim == 2 else ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query from all partial lists, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
