"""Reading the input tables and materialising intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` in the shared folder and read it back.

    This both publishes the table and cuts the lineage, so later stages and
    retries after an executor loss start from the written files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
