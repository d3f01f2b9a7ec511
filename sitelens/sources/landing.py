"""The raw landing folder: inventory, decoding, GeoJSON and JSON parsing, validation and ingest.

A landing folder is a table of ``path, modified_at, content`` (binary), as
given, or as read from storage with :func:`read_landing_folder` (Spark's
``binaryFile`` source).  Each file is one row, so decoding and parsing are
per-row JVM expressions spread over the cluster; only per-source metadata ever
reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sitelens.functions.text import contains_any
from sitelens.sources.sinks import write_collection

SUPPORTED = {".csv": "csv", ".json": "json", ".geojson": "geojson"}
_LONG_STRINGS = {"maxStringLen": str(2 ** 31 - 1)}
# CSV as ingest writes it and reads it back: quoted line breaks, outer white space and microseconds stay.
_CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "encoding": "UTF-8", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files under ``folder`` as ``path, modified_at, content``.

    Spark's ``binaryFile`` source skips empty files and names starting with
    '_' or '.', so existence checks should not rely on it alone.
    """
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        "path", F.col("modificationTime").alias("modified_at"), "content")


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(name: Column) -> Column:
    """Text from the last '.' to the end, dot included, case kept; '' without a dot."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def list_source_files(files: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Each file's name below ``prefix``, with its folders, its size and extension; elsewhere the last path segment."""
    path = F.col("path")
    name = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 2 ** 31 - 1)).otherwise(file_name(path))
    return files.select(name.alias("file_name"),
                        (F.octet_length("content") / F.lit(1048576.0)).alias("size_mib"),
                        extension(name).alias("extension"), "path")


def suggest_sources(files: DataFrame) -> DataFrame:
    """A proposed ingest config: one source per supported file, named from the file name."""
    inv = list_source_files(files).where(F.col("extension").isin(*SUPPORTED))
    name = F.translate(F.lower(F.substring_index("file_name", ".", 1)), "- ", "__")
    rows = inv.select(name.alias("name"), "file_name", F.substring(F.col("extension"), 2, 100).alias("type"))
    # Two files giving one name collide; keep the first file name, so reruns agree.
    picked = rows.groupBy("name").agg(F.min_by(F.struct("file_name", "type"), F.col("file_name")).alias("_f"))
    return picked.select("name", "_f.file_name", "_f.type",
                         F.concat(F.col("name"), F.lit("."), F.col("_f.type")).alias("output_name"))


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Add ``encoding`` (utf-8 when every byte sequence is valid UTF-8, else iso-8859-1) and ``text``.

    A leading byte-order mark is dropped.
    """
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    enc = F.when(utf8, F.lit("utf-8")).otherwise(F.lit("iso-8859-1"))
    text = F.when(utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    return files.withColumns({"encoding": enc, "text": F.regexp_replace(text, "^﻿", "")})


def csv_fields(line: Column) -> Column:
    """Split one CSV line into unquoted text fields; quoted fields keep commas and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'(?s)^".*"\z'), F.replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), F.lit('""'),
                                       F.lit('"'))).otherwise(f))


def text_lines(text: Column) -> Column:
    """Lines split on LF, a trailing CR dropped from each, and a blank final line ignored."""
    lines = F.transform(F.split(text, "\n", -1), lambda ln: F.regexp_replace(ln, "\r$", ""))
    n = F.size(lines)
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, n - 1)).otherwise(lines)


def decode_csv_files(files: DataFrame) -> DataFrame:
    """One row per data line of each '.csv' file (any case), with the header and the line's fields."""
    csv = with_decoded_text(files.where(F.lower(F.col("path")).endswith(".csv")))
    lines = csv.select("path", "encoding", text_lines(F.col("text")).alias("_lines"))
    header = csv_fields(F.get(F.col("_lines"), 0))
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    return lines.select("path", "encoding", header.alias("header_fields"), F.posexplode(data).alias("_pos", "_line")) \
        .select("path", "encoding", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "header_fields",
                csv_fields(F.col("_line")).alias("fields"))


def is_json(text: Column) -> Column:
    """Whether the text is one complete JSON value, of any size.

    The parser doesn't look beyond the value it reads, so the text is read inside two different brackets: what
    closes one too early, or adds a second value, is an error in the other.
    """
    options = _LONG_STRINGS | {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    broken = [F.from_json(F.concat(F.lit(before), text, F.lit(after)), "broken STRING", options)["broken"]
              for before, after in (('{"v":', "}"), ('{"v":[', "]}"))]
    return broken[0].isNull() & broken[1].isNull()


def parsed_feature_collection(text: Column) -> Column:
    """The FeatureCollection's features as raw JSON texts, or null when the file is not a complete one."""
    doc = F.from_json(text, "type STRING, features ARRAY<STRING>", _LONG_STRINGS)
    complete = is_json(text) & (doc["type"] == "FeatureCollection") & doc["features"].isNotNull()
    return F.when(complete, doc["features"])


def _with_suffix(files: DataFrame, suffix: str | None) -> DataFrame:
    return files if suffix is None else files.where(F.lower(F.col("path")).endswith(suffix))


def geojson_features(files: DataFrame, suffix: str | None = ".geojson") -> DataFrame:
    """One row per feature of each complete GeoJSON file (by default '.geojson', any case)."""
    gj = with_decoded_text(_with_suffix(files, suffix))
    return gj.select("path", F.posexplode(parsed_feature_collection(F.col("text"))).alias("_pos", "feature")) \
        .select("path", (F.col("_pos") + 1).cast("bigint").alias("feature_no"), "feature")


def geojson_failures(files: DataFrame, suffix: str = ".geojson") -> DataFrame:
    """Files with the suffix that are not complete FeatureCollections."""
    gj = with_decoded_text(files.where(F.lower(F.col("path")).endswith(suffix)))
    return gj.where(parsed_feature_collection(F.col("text")).isNull()).select(
        "path", F.lit("not a complete GeoJSON FeatureCollection").alias("error"))


def flatten_features(features: DataFrame, properties=("businessname", "businesstype", "status", "localarea")):
    """Named properties as text columns and a Point's coordinates as latitude and longitude."""
    f = F.from_json("feature", "geometry STRING, properties MAP<STRING, STRING>")
    g = F.from_json(f["geometry"], "type STRING, coordinates ARRAY<DOUBLE>")
    is_point = g["type"] == "Point"
    return features.select(
        *[c for c in features.columns if c != "feature"],
        *[f["properties"][p].alias(p) for p in properties],
        F.when(is_point, F.get(g["coordinates"], 1)).alias("latitude"),
        F.when(is_point, F.get(g["coordinates"], 0)).alias("longitude"))


@F.pandas_udf(ArrayType(StringType()))
def _scalar_tokens(lists: pd.Series) -> pd.Series:
    """For each element of a JSON list its own text if it is a scalar, else null."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)

    def tokens(text: str | None) -> list[str | None] | None:
        if text is None:
            return None
        found, at = [], text.index("[") + 1
        while True:
            while text[at] in " \t\r\n,":
                at += 1
            if text[at] == "]":
                return found
            value, end = decoder.raw_decode(text, at)
            found.append(None if isinstance(value, (dict, list)) else text[at:end])
            at = end

    return lists.map(tokens)


def json_elements(text: Column) -> Column:
    """Compact JSON texts of the top-level list's elements, or of the whole value; null if it does not parse.

    Objects and lists keep their key order, scalars their own text.
    """
    is_list = F.ltrim(text).startswith("[")
    wrapped = F.when(is_json(text), F.when(is_list, text).otherwise(F.concat(F.lit("["), text, F.lit("]"))))
    raw = F.from_json(wrapped, "ARRAY<STRING>", _LONG_STRINGS)
    records = F.from_json(wrapped, "ARRAY<MAP<STRING, STRING>>", _LONG_STRINGS)
    plain = F.coalesce(F.forall(records, lambda r: r.isNotNull()), F.lit(False))  # a list of objects needs no look at its tokens
    tokens = _scalar_tokens(F.when(~plain, wrapped))
    return F.when(plain, raw).otherwise(F.transform(F.arrays_zip(raw.alias("r"), tokens.alias("t")), lambda e: F.coalesce(e["t"], e["r"])))


def json_records(files: DataFrame, suffix: str | None = ".json") -> DataFrame:
    """One row per record of each JSON file (by default '.json', any case) that parses."""
    js = with_decoded_text(_with_suffix(files, suffix))
    return js.select("path", F.posexplode(json_elements(F.col("text"))).alias("_pos", "record")).select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("record_no"), "record")


def json_failures(files: DataFrame) -> DataFrame:
    js = with_decoded_text(files.where(F.lower(F.col("path")).endswith(".json")))
    return js.where(~is_json(F.col("text"))).select(
        "path", F.lit("not valid JSON").alias("error"))


def validate_sources(specs: DataFrame, files: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Per source spec: whether its file exists and parses under its type, with size, encoding and shape."""
    f = with_decoded_text(files).select(F.col("path").alias("_path"), "content", "encoding", "text")
    j = specs.join(f, F.concat(F.lit(prefix), specs["filename"]) == f["_path"], "left")
    exists = F.col("_path").isNotNull()
    size = F.octet_length("content")
    t = F.col("type")
    lines = text_lines(F.col("text"))
    csv_ok = exists & (size > 0) & (F.coalesce(F.length(F.get(lines, 0)), F.lit(0)) > 0)
    feats = parsed_feature_collection(F.col("text"))
    gj_ok = exists & feats.isNotNull()
    elems = json_elements(F.col("text"))
    js_ok = exists & (size > 0) & elems.isNotNull()
    known = t.isin("csv", "geojson", "json")
    readable = (F.when(t == "csv", csv_ok).when(t == "geojson", gj_ok).when(t == "json", js_ok)
                .otherwise(F.lit(False)))
    first_props = F.from_json(F.get(feats, 0), "properties MAP<STRING, STRING>")["properties"]
    rows = (F.when(t == "csv", F.size(lines) - 1).when(t == "geojson", F.size(feats))
            .when(t == "json", F.size(elems)))
    cols = (F.when(t == "csv", F.size(csv_fields(F.get(lines, 0))))
            .when(t == "geojson", F.coalesce(F.size(F.map_keys(first_props)), F.lit(0)) + 1)
            .when(t == "json", F.coalesce(F.size(F.json_object_keys(F.get(elems, 0))), F.lit(1))))
    error = (F.when(~exists, F.concat(F.lit("file not found: "), F.col("filename")))
             .when(~known, F.concat(F.lit("unsupported source type: "), t))
             .when(size == 0, F.lit("empty file"))
             .when(~readable, F.concat(F.lit("cannot parse as "), t)))
    return j.select(
        "name", "type", exists.alias("exists"), F.coalesce(readable, F.lit(False)).alias("readable"),
        (size / F.lit(1048576.0)).alias("size_mib"),
        F.when((t == "csv") & readable, F.col("encoding")).alias("encoding"),
        F.when(readable, rows).cast("bigint").alias("row_count"),
        F.when(readable, cols).cast("int").alias("column_count"),
        F.when(~F.coalesce(readable, F.lit(False)), error).alias("error"))


# ---------------------------------------------------------------------------
# Ingest

def apply_transforms(df: DataFrame, steps) -> DataFrame:
    """Apply configured steps in order: select_columns, rename_columns, filter_rows; others are skipped.

    ``filter_rows`` takes a Spark SQL predicate with SQL null logic.  Selecting
    a missing column raises, which fails the source.
    """
    for step in steps or []:
        kind = step["type"]
        if kind == "select_columns":
            missing = [c for c in step["columns"] if c not in df.columns]
            if missing:
                raise ValueError(f"select_columns: missing columns {missing}")
            df = df.select(*[F.col(f"`{c}`") for c in step["columns"]])
        elif kind == "rename_columns":
            mapping = {m["source"]: m["target"] for m in (step["mapping"] or []) if m["source"] in df.columns}
            df = df.withColumnsRenamed(mapping)
        elif kind == "filter_rows":
            df = df.where(F.expr(step["query"]))
    return df


def read_csv_source(spark: SparkSession, files: DataFrame, path: str, staging: str) -> DataFrame:
    """Decode one landing CSV to UTF-8 in ``staging`` and read it with a header and inferred types.

    A quoted field keeps its line breaks.
    """
    with_decoded_text(files.where(F.col("path") == path)).select("text").write.mode("overwrite").text(staging)
    return spark.read.options(header=True, inferSchema=True, escape='"', multiLine=True, encoding="UTF-8").csv(staging)


def _mentions(feature: Column, keywords: Sequence[str] | None, columns: Sequence[str] | None) -> Column:
    """Whether any listed property of a feature contains any keyword (case-insensitive)."""
    props = F.from_json(feature, "properties MAP<STRING, STRING>")["properties"]
    found = F.lit(False)
    for c in columns or []:
        found = found | F.coalesce(contains_any(props[c], keywords or []), F.lit(False))
    return found


def source_records(spark: SparkSession, files: DataFrame, spec: Row, staging: str, prefix: str = "raw/") -> DataFrame:
    """The records that a source's rules keep: CSV rows, or ``feature`` or ``record`` as JSON text.

    The spec's type decides how the file is read, whatever its suffix.
    """
    path = prefix + spec["filename"]
    if spec["type"] == "csv":
        return apply_transforms(read_csv_source(spark, files, path, staging), spec["transformations"])
    own = files.where(F.col("path") == path)
    if spec["type"] == "geojson":
        return geojson_features(own, None).where(_mentions(F.col("feature"), spec["filter_keywords"], spec["filter_columns"])).select("feature")
    return json_records(own, None).select("record")


def write_records(records: DataFrame, kind: str, target: str) -> None:
    """Write records as CSV with a header, as one GeoJSON FeatureCollection, or as JSON lines.

    A collection is one document, so one task writes it; it holds part of one source file, which was one row.
    """
    if kind == "csv":
        if len(records.columns) == 1:  # a null alone on its line would read as a blank line
            (name, dtype), = records.dtypes
            value = F.col(f"`{name}`")
            text = F.date_format(value, _CSV["timestampFormat"]) if dtype == "timestamp" else value.cast("string")
            records = records.select(F.coalesce(text, F.lit("")).alias(name))
        records.write.mode("overwrite").options(**_CSV).csv(target)
    elif kind == "geojson":
        write_collection(records, target)
    else:
        records.write.mode("overwrite").text(target)


def read_records(spark: SparkSession, kind: str, target: str, like: DataFrame | None = None) -> DataFrame:
    """Read what ``write_records`` wrote; CSV columns get the types of ``like``, or stay text."""
    if kind == "csv":
        found = spark.read.options(**_CSV).csv(target)
        if like is not None and found.columns == like.columns:
            found = spark.read.options(**_CSV).schema(like.schema).csv(target)
        return found
    if kind == "geojson":
        return geojson_features(read_landing_folder(spark, target), None).select("feature")
    return spark.read.text(target).withColumnRenamed("value", "record")


def ingest_sources(spark: SparkSession, specs: DataFrame, files: DataFrame, out: str,
                   prefix: str = "raw/") -> DataFrame:
    """Validate every source, then read, filter, transform and write each readable one.

    Outputs go to ``<out>/<output_name>``: CSV sources as CSV with a header,
    GeoJSON sources as a FeatureCollection, JSON sources as JSON lines.  A
    failing source is reported and does not stop the others.  A run manifest
    (run time, validation, specs and successful outputs) is written to
    ``<out>/_manifest``.
    """
    validation = validate_sources(specs, files, prefix)
    checked = {r["name"]: r.asDict() for r in validation.collect()}
    report = []
    for spec in specs.collect():
        v = checked[spec["name"]]
        target = f"{out}/{spec['output_name']}"
        if not v["readable"]:
            report.append((spec["name"], spec["output_name"], False, None, v["error"]))
            continue
        try:
            write_records(source_records(spark, files, spec, f"{out}/_staging/{spec['name']}", prefix), spec["type"], target)
            report.append((spec["name"], spec["output_name"], True, read_records(spark, spec["type"], target).count(), None))
        except Exception as exc:  # a failing source is reported, the others go on
            report.append((spec["name"], spec["output_name"], False, None, f"{type(exc).__name__}: {exc}"))
    result = spark.createDataFrame(report, "name STRING, output_name STRING, succeeded BOOLEAN, "
                                           "rows_written BIGINT, error STRING")
    manifest = validation.alias("v").join(specs.alias("s"), "name").join(
        result.where("succeeded").select("name", F.col("output_name").alias("written_output"), "rows_written"),
        "name", "left").select(F.current_timestamp().alias("run_time"), F.struct("v.*").alias("validation"),
                               F.struct("s.*").alias("spec"), "written_output", "rows_written")
    manifest.coalesce(1).write.mode("overwrite").json(f"{out}/_manifest")
    return result


def same_records(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows equally often, with the same column names, whatever their order."""
    if left.columns != right.columns:
        return False
    rows = left.select(F.struct("*").alias("row"), F.lit(1).alias("n")).union(right.select(F.struct("*").alias("row"), F.lit(-1).alias("n")))
    return rows.groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def reconcile_outputs(spark: SparkSession, specs: DataFrame, files: DataFrame, report: DataFrame, out: str,
                      prefix: str = "raw/") -> DataFrame:
    """Read back every output that ``ingest_sources`` reported as written to ``out``, and compare it with its source.

    Per source: ``records_kept`` by its rules, ``records_read`` from the output, and ``unchanged`` if both are the same records.  An
    output that is missing or unreadable has 0 records and counts as changed.
    """
    succeeded = {r["name"] for r in report.where("succeeded").collect()}
    rows = []
    for spec in specs.collect():
        if spec["name"] not in succeeded:
            continue
        kept = source_records(spark, files, spec, f"{out}/_reconcile/{spec['name']}", prefix)
        try:
            found = read_records(spark, spec["type"], f"{out}/{spec['output_name']}", kept)
            read, unchanged = found.count(), same_records(kept, found)
        except Exception:  # whatever is wrong with the output is the finding
            read, unchanged = 0, False
        rows.append((spec["name"], spec["output_name"], kept.count(), read, unchanged))
    return spark.createDataFrame(rows, "name STRING, output_name STRING, records_kept BIGINT, records_read BIGINT, unchanged BOOLEAN")
