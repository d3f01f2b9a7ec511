"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import run_folder


_recorders: list[list[str]] = []


@contextmanager
def recorded() -> Iterator[list[str]]:
    """The paths of the tables that ``written`` makes inside."""
    _recorders.append(made := [])
    try:
        yield made
    finally:
        _recorders.remove(made)


def remove_tables(spark: SparkSession, paths: list[str], reader: DataFrame) -> list[str]:
    """Delete recorded tables, except those that ``reader`` still reads, which are returned."""
    used = reader.inputFiles()
    kept = [path for path in paths if any(path in file for file in used)]
    for path in set(paths) - set(kept):
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    return kept


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that a lost executor costs no earlier work."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    for made in _recorders:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """A written ``table``, marked for broadcast if it has at most ``rows`` rows, so that what joins it isn't shuffled by its keys."""
    return F.broadcast(table) if table.count() <= rows else table
