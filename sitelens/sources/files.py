"""Path-based readers and writers for source files in storage.

They compose the landing-folder operators: files are read with Spark's
``binaryFile`` source, decoded and parsed per file as JVM expressions, and
CSV text is staged as UTF-8 so Spark's CSV reader can infer types in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.sources import landing as LD

# Text that pandas-style CSV readers treat as missing.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A UTF-8 CSV with a header row and inferred column types; doubled quotes escape quotes."""
    return (spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
            .option("multiLine", multiline).csv(path))


def read_csv_any_encoding(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """CSV files decoded as UTF-8 when valid, else ISO-8859-1, then read with inferred types.

    Each file is decoded on its own (one row per file), written as UTF-8 text to a file
    of its own in ``staging``, since each has a header, and read back with the CSV reader.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    LD.with_decoded_text(files).select("text").write.mode("overwrite").option("maxRecordsPerFile", 1).text(staging)
    return read_csv(spark, staging, multiline=True)


def null_tokens_to_null(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace missing-value tokens in text columns by null."""
    types = dict(df.dtypes)
    return df.select(*[F.when(F.col(f"`{c}`").isin(*tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                       if types[c] == "string" else F.col(f"`{c}`") for c in df.columns])


def read_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read every column as text, then ``try_cast`` the listed columns that exist; others stay text."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    raw = null_tokens_to_null(raw)
    return raw.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                        for c in raw.columns])


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: properties as text columns, plus the geometry as JSON text.

    Geometry stays text because mixed geometry types do not share a schema;
    ``point_coordinates`` style parsing takes the point out where needed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    feats = LD.geojson_features(files, suffix=None)
    parsed = F.from_json("feature", "geometry STRING, properties MAP<STRING, STRING>")
    rows = feats.select("feature_no", parsed["properties"].alias("_p"), parsed["geometry"].alias("geometry"))
    keys = sorted({k for r in rows.select(F.explode(F.map_keys("_p"))).distinct().collect() for k in r})
    return rows.select("feature_no", *[F.col("_p")[k].alias(k) for k in keys], "geometry")


def copy_json(spark: SparkSession, src: str, dst: str) -> int:
    """Rewrite JSON files as UTF-8 JSON lines: a list gives one line per element, else one line.

    Returns the number of records written.
    """
    files = spark.read.format("binaryFile").load(src).select("path", "content")
    records = LD.json_records(files, suffix=None)
    records.select("record").write.mode("overwrite").text(dst)
    return spark.read.text(dst).count()
