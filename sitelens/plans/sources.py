"""Landing-folder jobs: inventory, config suggestion, decoding, parsing, validation and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import run_folder
from sitelens.sources import landing as LD
from sitelens.sources.tables import read_table


def _files(spark, base):
    return read_table(spark, base, "raw_files")


def run_list_source_files(spark: SparkSession, base: str) -> DataFrame:
    return LD.list_source_files(_files(spark, base))


def run_suggest_sources(spark: SparkSession, base: str) -> DataFrame:
    return LD.suggest_sources(_files(spark, base))


def run_decode_raw_csv(spark: SparkSession, base: str) -> DataFrame:
    return LD.decode_csv_files(_files(spark, base))


def run_read_licence_geojson(spark: SparkSession, base: str) -> DataFrame:
    """Flatten GeoJSON files; files that fail to parse are written to a report beside the run."""
    files = _files(spark, base)
    out = run_folder(spark, "licence_geojson")
    LD.geojson_failures(files).write.mode("overwrite").json(f"{out}/failures")
    return LD.flatten_features(LD.geojson_features(files))


def run_copy_json_sources(spark: SparkSession, base: str) -> DataFrame:
    """Re-emit JSON files as UTF-8 JSON lines, one folder per file, and report unparseable ones."""
    files = _files(spark, base)
    out = run_folder(spark, "json_copies")
    records = LD.json_records(files)
    records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    records.select(LD.file_name(F.col("path")).alias("file"), "record_no", "record") \
        .orderBy("file", "record_no").select("file", "record").write.mode("overwrite") \
        .partitionBy("file").text(f"{out}/json")
    LD.json_failures(files).write.mode("overwrite").json(f"{out}/failures")
    return records


def run_validate_sources(spark: SparkSession, base: str) -> DataFrame:
    return LD.validate_sources(read_table(spark, base, "source_specs"), _files(spark, base))


def run_ingest_sources(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "ingest")
    return LD.ingest_sources(spark, read_table(spark, base, "source_specs"), _files(spark, base), out)


def run_reconcile_ingest_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Ingest all sources, read every output back and compare it with what its source's rules keep."""
    specs, files, out = read_table(spark, base, "source_specs"), _files(spark, base), run_folder(spark, "ingest")
    return LD.reconcile_outputs(spark, specs, files, LD.ingest_sources(spark, specs, files, out), out)


SOURCE_FILES_SQL = r"""
SELECT regexp_replace(path, '^raw/', '') AS file_name, octet_length(content) / 1048576.0 AS size_mib,
       regexp_extract(regexp_replace(path, '^raw/', ''), '(\.[^.]*)$', 1) AS extension, path
FROM raw_files
"""
