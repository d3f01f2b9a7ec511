"""Made-up inputs that once lost rows or stopped a job."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitelens.functions.parsing import plain_decimal
from sitelens.session import run_folder
from sitelens.sources.landing import csv_fields, ingest_sources
from sitelens.streaming.reviews import daily_volume_stream


def test_backlog_out_of_time_order_keeps_every_review(spark, tmp_path):
    for i, year in enumerate((2024, 2021, 2020)):
        row = {"review_id": i, "place_key": "p", "text": "fine", "lang": "en", "rating": 4,
               "published_at": datetime(year, 5, 1, tzinfo=timezone.utc), "fetched_at": datetime(2024, 6, 1, tzinfo=timezone.utc)}
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"review_texts{i}.parquet")
    base = run_folder(spark, "test-backlog")
    found = daily_volume_stream(spark, str(tmp_path), f"{base}/table", f"{base}/checkpoint", max_files_per_trigger=1)
    assert {r.day.year for r in found.collect()} == {2020, 2021, 2024}


def test_source_type_decides_over_file_suffix(spark):
    files = spark.createDataFrame([("raw/list.geojson", datetime(2024, 1, 1), bytearray(b'[{"a": 1}, {"a": 2}]'))],
                                  "path string, modified_at timestamp, content binary")
    step = "struct<type:string,columns:array<string>,mapping:array<struct<source:string,target:string>>,query:string>"
    specs = spark.createDataFrame([("one", "list.geojson", "json", "one_out")], "name string, filename string, type string, output_name string")
    specs = specs.withColumns({"filter_keywords": F.lit(None).cast("array<string>"), "filter_columns": F.lit(None).cast("array<string>"),
                               "transformations": F.lit(None).cast(f"array<{step}>")})
    row = ingest_sources(spark, specs, files, run_folder(spark, "test-ingest")).first()
    assert (row.succeeded, row.rows_written) == (True, 2)


def test_huge_counts_and_trailing_line_feeds_are_null(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("4\n",), ("12",)], "x string")
    assert [r[0] for r in df.select(plain_decimal("x").try_cast("bigint")).collect()] == [None, None, 12]


def test_long_quoted_csv_fields(spark):
    field = 'a,b""' * 20_000
    df = spark.createDataFrame([(f'1,"{field}",z',), ('"x\ry",2',)], "line string")
    assert [r[0] for r in df.select(csv_fields(F.col("line"))).collect()] == [["1", field.replace('""', '"'), "z"], ["x\ry", "2"]]
