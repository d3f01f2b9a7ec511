"""Sinks: CSV, GeoJSON and the feature table with its name list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; doubled quotes escape quotes inside fields."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def geojson_features(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
                     properties: Sequence[str] | None = None) -> DataFrame:
    """One GeoJSON Feature (as JSON text) per row, Point coordinates longitude first."""
    props = [c for c in (properties or df.columns) if c not in (lon, lat)]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson_lines(df: DataFrame, path: str, **kw) -> None:
    """Features as line-delimited GeoJSON text, written in parallel by every task."""
    geojson_features(df, **kw).write.mode("overwrite").text(path)


def write_feature_collection(df: DataFrame, path: str, **kw) -> None:
    """A single FeatureCollection document, for small results such as one row per category.

    The features are gathered into one task, so callers pass only results whose
    size is bounded (for example by the number of categories).
    """
    write_collection(geojson_features(df, **kw), path)


def write_collection(features: DataFrame, path: str) -> None:
    """Features given as JSON text in one column ``feature``, as a single FeatureCollection document."""
    doc = features.agg(F.concat(F.lit('{"type": "FeatureCollection", "features": ['),
                                F.coalesce(F.array_join(F.collect_list("feature"), ", "), F.lit("")),
                                F.lit("]}")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def write_feature_table(df: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Store the table as Parquet with the feature name list beside it (``_features``).

    The feature columns also carry ``{"feature": true}`` column metadata.
    """
    marked = df.select(*[F.col(c).alias(c, metadata={"feature": True}) if c in features else F.col(c)
                         for c in df.columns])
    marked.write.mode("overwrite").parquet(f"{path}/table")
    spark = df.sparkSession
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position INT, feature_name STRING") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/feature_names")
    return spark.read.parquet(f"{path}/table")


def read_feature_names(spark, path: str) -> list[str]:
    """The stored feature names in their order."""
    return [r["feature_name"] for r in spark.read.parquet(f"{path}/feature_names").orderBy("position").collect()]
