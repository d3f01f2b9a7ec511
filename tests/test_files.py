import json

from pyspark.sql import functions as F

from sitelens.sources import files as FS
from sitelens.sources.sinks import geojson_features, read_feature_names, write_csv, write_feature_collection, \
    write_feature_table


def test_csv_round_trip_keeps_quotes_accents_and_nulls(spark, tmp_path):
    # Made-up rows for the test.
    df = spark.createDataFrame([("Crème \"Brûlée\", Ltd", 4.5, None), ("Plain", None, 3)],
                               "name STRING, stars DOUBLE, reviews INT")
    write_csv(df, str(tmp_path / "out"))
    back = FS.read_csv(spark, str(tmp_path / "out"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("Crème \"Brûlée\", Ltd", 4.5, None), ("Plain", None, 3)]


def test_latin1_csv_is_decoded(spark, tmp_path):
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "a.csv").write_bytes(b"name,n\ncaf\xe9,1\n")
    df = FS.read_csv_any_encoding(spark, str(tmp_path / "src"), str(tmp_path / "stage"))
    assert [tuple(r) for r in df.collect()] == [("café", 1)]


def test_every_header_is_dropped(spark, tmp_path):
    (tmp_path / "src").mkdir()
    for i in range(6):
        (tmp_path / "src" / f"{i}.csv").write_bytes(b'name,n\n"two\nlines",1\ncaf\xe9,2\n')
    df = FS.read_csv_any_encoding(spark, str(tmp_path / "src"), str(tmp_path / "stage"))
    assert sorted(tuple(r) for r in df.collect()) == [("café", 2)] * 6 + [("two\nlines", 1)] * 6


def test_typed_csv(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1.5,N/A,x\nbad,2,y\n")
    df = FS.read_csv_typed(spark, str(tmp_path / "t.csv"), {"a": "double", "b": "double", "z": "double"})
    assert [tuple(r) for r in df.collect()] == [(1.5, None, "x"), (None, 2.0, "y")]


def test_geojson_and_json_copy(spark, tmp_path):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-123.1, 49.2]},
         "properties": {"businessname": "A", "status": "Issued"}}]}
    (tmp_path / "l.geojson").write_text(json.dumps(fc))
    rows = FS.read_geojson(spark, str(tmp_path / "l.geojson")).collect()
    assert rows[0]["businessname"] == "A" and json.loads(rows[0]["geometry"])["coordinates"] == [-123.1, 49.2]
    (tmp_path / "j.json").write_text('[{"b": 1, "a": "é"}, {"c": null}]')
    n = FS.copy_json(spark, str(tmp_path / "j.json"), str(tmp_path / "copy"))
    assert n == 2
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "copy")).collect()) == ['{"b":1,"a":"é"}', '{"c":null}']


def test_geojson_collection_and_feature_table(spark, tmp_path):
    df = spark.createDataFrame([("A", 49.2, -123.1)], "name STRING, latitude DOUBLE, longitude DOUBLE")
    write_feature_collection(df, str(tmp_path / "g"))
    doc = json.loads(spark.read.text(str(tmp_path / "g")).first()[0])
    assert doc["features"][0]["geometry"]["coordinates"] == [-123.1, 49.2]
    t = write_feature_table(df, ["latitude", "longitude"], str(tmp_path / "ft"))
    assert read_feature_names(spark, str(tmp_path / "ft")) == ["latitude", "longitude"]
    assert t.schema["latitude"].metadata.get("feature") is True
