import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitelens.operators import reviews as R
from sitelens.plans import reviews as PR
from sitelens.plans import streams as P
from sitelens.streaming import listings as SL
from sitelens.streaming import reviews as SR
from sitelens.streaming import upsert as U
from tests.oracle import assert_frames_close, assert_same, duck


def _split_reviews(src: str, parts: int) -> list[str]:
    """Split the review table into files in fetch order, re-delivering some rows in a later file."""
    t = pq.read_table(src).sort_by("fetched_at")
    n = t.num_rows
    folder = tempfile.mkdtemp(prefix="stream-src-")
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i > 0:
            # Re-deliver a few rows of the first part to check they are not counted twice.
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, t.slice(0, 25)])
        p = os.path.join(folder, f"part{i}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def test_sentiment_stream_restart_counts_each_review_once(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    files = _split_reviews(f"{base}/review_texts.parquet", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.rename(files[0], landing / "review_texts-0.parquet")
    SR.sentiment_stream(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    for i, f in enumerate(files[1:], start=1):
        os.rename(f, landing / f"review_texts-{i}.parquet")
    got = SR.sentiment_stream(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    want = R.sentiment_rollup(R.lexicon_sentiment(R.distinct_reviews(spark.read.parquet(f"{base}/review_texts.parquet"))))
    assert_frames_close(got, want.select(*got.columns))


def test_review_sentiment_stream_job(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = P.run_review_sentiment_stream(spark, base)
    want = R.sentiment_rollup(R.lexicon_sentiment(R.distinct_reviews(spark.read.parquet(f"{base}/review_texts.parquet"))))
    assert_frames_close(got, want.select(*got.columns))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_volume_stream_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(P.run_daily_review_volume_stream(spark, base), duck(base), P.DAILY_REVIEW_VOLUME_SQL)


def test_daily_volume_stream_in_parts_keeps_late_reviews(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    files = _split_reviews(f"{base}/review_texts.parquet", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, f in enumerate(files):
        os.rename(f, landing / f"review_texts-{i}.parquet")
    got = SR.daily_volume_stream(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"),
                                 max_files_per_trigger=1)
    assert_same(got, duck(base), P.DAILY_REVIEW_VOLUME_SQL)


def _review_folder(base, tmp_path):
    """The review table as Spark writes larger ones: a folder of part files."""
    table = tmp_path / "landing" / "review_texts.parquet"
    table.mkdir(parents=True)
    for i, f in enumerate(_split_reviews(f"{base}/review_texts.parquet", 2)):
        os.rename(f, table / f"part-{i}.parquet")
    return str(tmp_path / "landing")


def test_daily_volume_stream_reads_a_table_folder(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = P.run_daily_review_volume_stream(spark, _review_folder(base, tmp_path))
    assert_same(got, duck(base), P.DAILY_REVIEW_VOLUME_SQL)


def test_sentiment_stream_reads_a_table_folder(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = P.run_review_sentiment_stream(spark, _review_folder(base, tmp_path))
    want = R.sentiment_rollup(R.lexicon_sentiment(R.distinct_reviews(spark.read.parquet(f"{base}/review_texts.parquet"))))
    assert_frames_close(got, want.select(*got.columns))


def test_latest_listing_upsert(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = P.run_latest_listing_upsert(spark, base)
    con = duck(base)
    want = con.sql(f"""
        SELECT f.*, c.n AS scrape_count FROM ({PR.LATEST_LISTING_SQL}) f
        JOIN (SELECT place_key, count(*) AS n FROM (SELECT DISTINCT * FROM review_feed) GROUP BY 1) c USING (place_key)
    """).fetchall()
    assert got.count() == len(want)
    assert_same(got, con, f"""
        SELECT f.*, c.n AS scrape_count FROM ({PR.LATEST_LISTING_SQL}) f
        JOIN (SELECT place_key, count(*) AS n FROM (SELECT DISTINCT * FROM review_feed) GROUP BY 1) c USING (place_key)
    """)
    # Replaying a batch changes nothing.
    folder = str(tmp_path / "upsert")
    feed = spark.read.parquet(f"{base}/review_feed.parquet")
    first = SL.upsert_feed(spark, feed, folder)
    before = sorted(map(tuple, first.collect()))
    SL.merge_scrapes(feed.where("year(scraped_at) = 2022"), 0, folder)
    after = sorted(map(tuple, SL.current_listings(spark, folder).collect()))
    assert before == after


def test_scrapes_within_a_millisecond_both_count(spark, tmp_path):
    # Made-up scrapes at the turn of a year, 100 microseconds apart, one of them twice.
    values = ", ".join(f"('p', 't', '4', '1', 'c', 'c', 's', 'v', '$', TIMESTAMP '{t}')" for t in (
        "2022-12-31 23:59:59.9999", "2023-01-01 00:00:00", "2023-01-01 00:00:00.0001", "2023-01-01 00:00:00.0001"))
    feed = spark.sql(f"SELECT * FROM VALUES {values} AS f(place_key, title, totalScore, reviewsCount, categoryName, categories, street, city, price, scraped_at)")
    row = SL.upsert_feed(spark, feed, str(tmp_path / "close")).first()
    assert row["scrape_count"] == 3 and row["scraped_at"].microsecond == 100


def test_replaying_a_compacted_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "keyed")

    def put(batch, rows):
        U.upsert_batch(spark.createDataFrame(rows, "k INT, v STRING"), batch, path)

    def current():
        return {r.k: r.v for r in U.read_current(spark, path, ["k"]).collect()}

    def compact():
        U.compact(spark, path, lambda rows: U.latest_rows(rows, ["k"]))

    put(0, [(1, "a"), (2, "a")])
    put(1, [(2, "b"), (3, None)])
    put(5, [(4, "f")])
    before = current()
    compact()
    assert current() == before == {1: "a", 2: "b", 3: None, 4: "f"}
    put(0, [(1, "replayed"), (2, "replayed")])
    assert current() == before
    put(3, [(1, "d"), (4, "d")])  # an older batch that no snapshot contains yet
    put(6, [(3, "g")])
    after = {1: "d", 2: "b", 3: "g", 4: "f"}
    assert current() == after
    compact()
    compact()
    assert current() == after
    assert U._newest_snapshot(spark, path)[::2] == (2, [(0, 1), (3, 3), (5, 6)])


def test_compacted_listings_stay_the_same(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/odd/review_feed.parquet")
    plain, compacted = (SL.upsert_feed(spark, feed, str(tmp_path / name), compact_every=every) for name, every in (("a", 100), ("b", 2)))
    assert plain.exceptAll(compacted).isEmpty() and compacted.exceptAll(plain).isEmpty()
    SL.merge_scrapes(feed.where("year(scraped_at) = 2022").withColumn("title", F.lit("replayed")), 0, str(tmp_path / "b"))
    again = SL.current_listings(spark, str(tmp_path / "b"))
    assert plain.exceptAll(again).isEmpty() and again.exceptAll(plain).isEmpty()


def test_stream_jobs_resume_and_compact(spark, data_root, tmp_path):
    """A second run reads only the new file; compaction after every batch changes no result."""
    base = f"{data_root}/odd"
    files = _split_reviews(f"{base}/review_texts.parquet", 2)
    landing = tmp_path / "landing"
    landing.mkdir()
    os.rename(files[0], landing / "review_texts-0.parquet")
    first = P.run_daily_review_volume_stream(spark, str(landing)).count()
    table = f"{P.job_folder(spark, 'daily_review_volume_stream', str(landing))}/table"
    batches = [spark.read.parquet(table).select("_batch").distinct().count()]
    assert P.run_daily_review_volume_stream(spark, str(landing)).count() == first
    batches.append(spark.read.parquet(table).select("_batch").distinct().count())
    os.rename(files[1], landing / "review_texts-1.parquet")
    assert_same(P.run_daily_review_volume_stream(spark, str(landing)), duck(base), P.DAILY_REVIEW_VOLUME_SQL)
    batches.append(spark.read.parquet(table).select("_batch").distinct().count())
    assert batches == [1, 1, 2]
    got = SR.daily_volume_stream(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1, compact_every=1)
    assert_same(got, duck(base), P.DAILY_REVIEW_VOLUME_SQL)
