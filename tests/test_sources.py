import json

import pytest
from pyspark.sql import functions as F

from sitelens.plans import sources as P
from sitelens.sources import landing as LD
from tests.oracle import assert_same, duck


def test_list_source_files(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert_same(P.run_list_source_files(spark, base), duck(base), P.SOURCE_FILES_SQL)


def test_suggest_sources(spark, data_root):
    got = {r["name"]: r.asDict() for r in P.run_suggest_sources(spark, f"{data_root}/sf0.001").collect()}
    assert got["business_licences"]["type"] == "geojson"
    assert got["census_2021"]["output_name"] == "census_2021.csv"
    assert "food_trucks_2024" not in got and "google_overview" not in got  # '.GeoJSON' and '.CSV' are skipped
    assert got["google_reviews"]["file_name"] == "google_reviews.csv"


def _files(spark, rows):
    return spark.createDataFrame([(p, None, c) for p, c in rows], "path STRING, modified_at TIMESTAMP, content BINARY")


def test_decode_csv_edge_cases(spark):
    # Made-up files: a Latin-1 file with CRLF endings, and a UTF-8 one with a BOM and quoted fields.
    files = _files(spark, [
        ("raw/a.csv", b"name,city\r\ncaf\xe9,Van\r\n"),
        ("raw/b.CSV", '﻿name,note\n"x, y","say ""hi"""\n,\n\n'.encode("utf-8")),
        ("raw/empty.csv", b""),
    ])
    rows = sorted((r["path"], r["line_no"], r["encoding"], r["header_fields"], r["fields"])
                  for r in LD.decode_csv_files(files).collect())
    assert rows == [
        ("raw/a.csv", 1, "iso-8859-1", ["name", "city"], ["café", "Van"]),
        ("raw/b.CSV", 1, "utf-8", ["name", "note"], ["x, y", 'say "hi"']),
        ("raw/b.CSV", 2, "utf-8", ["name", "note"], ["", ""]),
        ("raw/b.CSV", 3, "utf-8", ["name", "note"], [""]),
    ]


def test_decode_raw_csv_against_python(spark, data_root):
    import csv
    import io

    import pyarrow.parquet as pq
    base = f"{data_root}/sf0.01"
    got = {(r["path"], r["line_no"]): (r["encoding"], r["fields"]) for r in P.run_decode_raw_csv(spark, base).collect()}
    want = {}
    for row in pq.read_table(f"{base}/raw_files.parquet").to_pylist():
        if not row["path"].lower().endswith(".csv") or not row["content"]:
            continue
        try:
            text, enc = row["content"].decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            text, enc = row["content"].decode("iso-8859-1"), "iso-8859-1"
        text = text.lstrip("﻿")
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, ln in enumerate(lines[1:], start=1):
            want[(row["path"], i)] = (enc, next(csv.reader(io.StringIO(ln))) if ln else [""])
    assert got == want


def test_geojson_and_json_parsing(spark):
    # Made-up files: a complete collection, a truncated one, a JSON list, a JSON object and broken JSON.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-123.1, 49.2]},
         "properties": {"businessname": "Crème Café", "businesstype": "Cafe", "status": "Issued"}},
        {"type": "Feature", "geometry": {"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]},
         "properties": {"businessname": None, "localarea": "Downtown"}}]}
    files = _files(spark, [
        ("raw/a.geojson", json.dumps(fc).encode()),
        ("raw/b.GeoJSON", json.dumps(fc).encode()[:60]),
        ("raw/list.json", b'[{"b": 1, "a": [1, 2], "c": null}, 2.5, "x", null]'),
        ("raw/obj.json", b'{"source": "city", "version": 3}'),
        ("raw/broken.json", b'{"type": '),
    ])
    feats = LD.flatten_features(LD.geojson_features(files)).orderBy("feature_no").collect()
    assert [(r["path"], r["feature_no"], r["businessname"], r["status"], r["localarea"], r["latitude"],
             r["longitude"]) for r in feats] == [
        ("raw/a.geojson", 1, "Crème Café", "Issued", None, 49.2, -123.1),
        ("raw/a.geojson", 2, None, None, "Downtown", None, None)]
    assert [r["path"] for r in LD.geojson_failures(files).collect()] == ["raw/b.GeoJSON"]
    recs = sorted((r["path"], r["record_no"], r["record"]) for r in LD.json_records(files).collect())
    assert recs == [("raw/list.json", 1, '{"b":1,"a":[1,2],"c":null}'), ("raw/list.json", 2, "2.5"),
                    ("raw/list.json", 3, '"x"'), ("raw/list.json", 4, "null"),
                    ("raw/obj.json", 1, '{"source":"city","version":3}')]
    assert [r["path"] for r in LD.json_failures(files).collect()] == ["raw/broken.json"]


def test_names_keep_nested_folders(spark):
    files = _files(spark, [("raw/a b.csv", b"x"), ("raw/2024/May-1.csv", b"x"), ("file:/data/c.csv", b"x")])
    assert {r["file_name"] for r in LD.list_source_files(files).collect()} == {"a b.csv", "2024/May-1.csv", "c.csv"}
    assert {r["name"] for r in LD.suggest_sources(files).collect()} == {"a_b", "2024/may_1", "c"}


def test_json_scalars_keep_their_own_text(spark):
    # Made-up lists; strings that look like other values stay strings, also beside a huge value.
    tokens = ["1", '"1"', "-0.0", "1e400", "true", '"true"', "null", '"null"', '"{x"', '"[1]"', '"a\\n\\"b"', "12345678901234567890123"]
    for extra in ([], ['{"a":[1,null]}'], [json.dumps(["x" * 1_000_000] * 20, separators=(",", ":"))]):
        files = _files(spark, [("raw/a.json", f" [ {' , '.join(tokens + extra)} ]\n".encode()), ("raw/b.json", b' "1" '), ("raw/c.json", b"[]")])
        found = LD.json_records(files).orderBy("path", "record_no").collect()
        assert [r["record"] for r in found] == tokens + extra + ['"1"']


SPEC = ("name STRING, filename STRING, type STRING, output_name STRING, filter_keywords ARRAY<STRING>, filter_columns ARRAY<STRING>, "
        "transformations ARRAY<STRUCT<type: STRING, columns: ARRAY<STRING>, mapping: ARRAY<STRUCT<source: STRING, target: STRING>>, query: STRING>>")


@pytest.fixture
def made_up_sources(spark):
    """Made-up files with quoted line breaks, outer spaces, copies, microseconds and odd suffixes, and their specs."""
    features = [{"type": "Feature", "geometry": {"type": "Point", "coordinates": [i, 0.5]}, "properties": {"name": f"Bar {i}\n\"x\"", "n": i}} for i in range(3)]
    features += [features[0], {"type": "Feature", "geometry": None, "properties": {"name": None}}]
    files = _files(spark, [
        ("raw/a.txt", b'id,note,at\r\n1,"two\r\nlines, ""quoted""",2024-01-02 03:04:05.123456\r\n1,"two\r\nlines, ""quoted""",2024-01-02 03:04:05.123456\r\n2,  padded  ,\r\n3,caf\xe9,\r\n'),
        ("raw/b.csv", json.dumps({"type": "FeatureCollection", "features": features}, indent=1).encode()),
        ("raw/c.json", b'[1, "1", {"a": "x\\ny"}, null]'), ("raw/broken.json", b"[1")])
    step = ("select_columns", ["at"], None, None)
    specs = spark.createDataFrame([
        ("table", "a.txt", "csv", "table", None, None, None), ("one_column", "a.txt", "csv", "one_column", None, None, [step]),
        ("none", "a.txt", "csv", "none", None, None, [("filter_rows", None, None, "id > 5")]),
        ("bars", "b.csv", "geojson", "bars", ["bar"], ["name", "absent"], None), ("values", "c.json", "json", "values", None, None, None),
        ("broken", "broken.json", "json", "broken", None, None, None)], SPEC)
    return specs, files


def test_outputs_reconcile_with_their_sources(spark, tmp_path, made_up_sources):
    specs, files = made_up_sources
    out = str(tmp_path)
    report = LD.ingest_sources(spark, specs, files, out)
    rows = {r["name"]: (r["records_kept"], r["records_read"], r["unchanged"]) for r in LD.reconcile_outputs(spark, specs, files, report, out).collect()}
    assert rows == {"table": (4, 4, True), "one_column": (4, 4, True), "none": (0, 0, True), "bars": (4, 4, True), "values": (4, 4, True)}
    assert {r["name"]: r["rows_written"] for r in report.collect()} == {k: v[1] for k, v in rows.items()} | {"broken": None}
    document = json.loads("".join(r[0] for r in spark.read.text(f"{out}/bars").collect()))
    assert document["type"] == "FeatureCollection" and sorted(f["properties"]["n"] for f in document["features"]) == [0, 0, 1, 2]


def test_damaged_outputs_are_noticed(spark, tmp_path, made_up_sources):
    specs, files = made_up_sources
    out = str(tmp_path)
    report = LD.ingest_sources(spark, specs, files, out)
    table = LD.read_records(spark, "csv", f"{out}/table").collect()
    changed = spark.createDataFrame([table[0], table[2], table[2], table[3]], "id STRING, note STRING, at STRING")  # a copy of another row instead of its own
    LD.write_records(changed, "csv", f"{out}/table")
    LD.write_records(spark.createDataFrame([("1",), ('"1"',), ('{"a":"x',), ('y"}',), ("null",)], "record STRING"), "json", f"{out}/values")
    spark.createDataFrame([("{",)], "value STRING").write.mode("overwrite").text(f"{out}/bars")
    moved = specs.withColumn("output_name", F.when(F.col("name") == "none", "elsewhere").otherwise(F.col("output_name")))
    found = LD.reconcile_outputs(spark, moved, files, report, out).collect()
    assert {r["name"]: (r["records_read"], r["unchanged"]) for r in found} == {
        "table": (4, False), "one_column": (4, True), "none": (0, False), "bars": (0, False), "values": (5, False)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_outputs_reconcile(spark, data_root, scale):
    rows = P.run_reconcile_ingest_outputs(spark, f"{data_root}/{scale}").collect()
    assert len(rows) >= 7 and all(r["unchanged"] and r["records_kept"] == r["records_read"] for r in rows)


def test_validate_and_ingest(spark, data_root):
    base = f"{data_root}/sf0.001"
    v = {r["name"]: r.asDict() for r in P.run_validate_sources(spark, base).collect()}
    assert v["missing"]["exists"] is False and v["missing"]["readable"] is False and v["missing"]["error"]
    assert v["empty"]["readable"] is False and v["empty"]["size_mib"] == 0.0
    assert v["broken"]["readable"] is False
    assert v["notes"]["readable"] is False and "txt" in v["notes"]["error"]
    import pyarrow.parquet as pq
    raw = {r["path"]: r["content"] for r in pq.read_table(f"{base}/raw_files.parquet").to_pylist()}
    try:
        raw["raw/census_2021.csv"].decode("utf-8")
        enc = "utf-8"
    except UnicodeDecodeError:
        enc = "iso-8859-1"
    assert v["census"]["readable"] and v["census"]["encoding"] == enc and v["census"]["column_count"] == 4
    assert v["neighbourhoods"]["readable"] and v["run_meta"]["row_count"] == 1
    assert v["business_licences"]["readable"] and v["business_licences"]["row_count"] > 0
    r = {x["name"]: x.asDict() for x in P.run_ingest_sources(spark, base).collect()}
    assert set(r) == set(v)
    for name in ("missing", "empty", "broken", "notes"):
        assert r[name]["succeeded"] is False and r[name]["rows_written"] is None and r[name]["error"]
    assert r["census"]["succeeded"] and r["census"]["rows_written"] > 0
    assert r["run_meta"]["rows_written"] == 1
    assert r["neighbourhoods"]["rows_written"] == v["neighbourhoods"]["row_count"]
    assert r["business_licences"]["rows_written"] <= v["business_licences"]["row_count"]


def test_json_validity(spark):
    # Made-up texts, most of them deliberately broken.
    good = ['{"a": 1}', " [1, 2] ", "2.5", '"x"', "null", "[]", '{"a": {"b": [1, {}]}}', '{"a": 1, "a": 2}']
    bad = ["", " ", '{"a": 1', '{"a": 1}}', "[1]]", "1, 2", '1, "w": 2', "1]}", "1}", '{"a": 1} {"b": 2}', '"x', "{'a': 1}", "NaN", "[1,]", "x"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text STRING").select("text", LD.is_json(F.col("text")).alias("ok")).collect()
    assert {r["text"] for r in rows if r["ok"]} == set(good)


def test_large_json_files_keep_their_rows(spark, tmp_path):
    """Valid files of 150 MB: a feature collection, a list of records, one object, and a list with a scalar beside a large value."""
    filler, n = "x" * 1_000_000, 150
    feature = json.dumps({"type": "Feature", "geometry": None, "properties": {"note": filler}})
    record = json.dumps({"note": filler})
    (tmp_path / "a.geojson").write_text('{"type": "FeatureCollection", "features": [' + ",".join([feature] * n) + "]}")
    (tmp_path / "list.json").write_text("[" + ",".join([record] * n) + "]")
    (tmp_path / "object.json").write_text('{"rows": [' + ",".join([record] * n) + "]}")
    (tmp_path / "mixed.json").write_text('["s", 1, null, [' + ",".join([record] * n) + "]]")
    files = LD.read_landing_folder(spark, str(tmp_path)).withColumn("path", LD.file_name(F.col("path")))
    assert LD.geojson_features(files).count() == n
    counts = {r["path"]: r["count"] for r in LD.json_records(files).groupBy("path").count().collect()}
    assert counts == {"list.json": n, "object.json": 1, "mixed.json": 4}
    assert LD.geojson_failures(files).isEmpty() and LD.json_failures(files).isEmpty()
    small = LD.json_records(files.where("path = 'mixed.json'")).where("record_no < 4").orderBy("record_no")
    assert [r["record"] for r in small.collect()] == ['"s"', "1", "null"]
