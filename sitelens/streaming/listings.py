"""Keep one current row per scraped place while scrapes arrive in time order.

Each batch of scrapes contributes, per place, its latest row and the
fingerprints of the distinct scrape rows it saw.  Both go into keyed upsert
tables partitioned by batch, so rerunning a batch changes nothing.  The current
table takes, per place, the latest row over all batches and counts the distinct
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.reviews import FEED_COLUMNS, latest_listing
from sitelens.streaming.upsert import BATCH, compact, table_rows, upsert_batch


def fingerprint(cols) -> F.Column:
    """SHA-256 of the row's values, times to the microsecond, so only exact copies share a fingerprint."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), options), 256)


def merge_scrapes(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert one batch of scrape rows into the listings table under ``folder``."""
    cols = [c for c in FEED_COLUMNS if c in batch.columns]
    upsert_batch(latest_listing(batch.select(*cols)), batch_id, f"{folder}/latest")
    seen = batch.select("place_key", fingerprint(cols).alias("fingerprint")).distinct()
    upsert_batch(seen, batch_id, f"{folder}/seen")


def compact_listings(spark: SparkSession, folder: str) -> None:
    """Merge all batches so far into one latest row per place and its distinct fingerprints."""
    compact(spark, f"{folder}/latest", lambda rows: latest_listing(rows.drop(BATCH)))
    compact(spark, f"{folder}/seen", lambda rows: rows.select("place_key", "fingerprint").distinct())


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per place: the latest scrape over all batches and the number of distinct scrapes."""
    latest = latest_listing(table_rows(spark, f"{folder}/latest").drop(BATCH))
    counts = table_rows(spark, f"{folder}/seen").groupBy("place_key").agg(
        F.count_distinct("fingerprint").alias("scrape_count"))
    return latest.join(counts, "place_key").select(*FEED_COLUMNS, "scrape_count")


def scrape_batches(feed: DataFrame, unit: str = "year") -> list:
    """The distinct scrape periods in time order; one small row per period reaches the driver."""
    period = F.date_trunc(unit, "scraped_at")
    return [r[0] for r in feed.select(period.alias("p")).distinct().orderBy("p").collect()]


def upsert_feed(spark: SparkSession, feed: DataFrame, folder: str, unit: str = "year", compact_every: int = 100) -> DataFrame:
    """Merge the feed period by period, in scrape order, and return the current table.

    Each period is a plain range of scrape times, which reaches the scan.  The table is compacted every so many periods.
    """
    time = F.col("scraped_at")
    for i, p in enumerate(scrape_batches(feed, unit)):
        merge_scrapes(feed.where((time >= F.lit(p)) & (time < F.lit(p) + F.expr(f"INTERVAL 1 {unit}"))), i, folder)
        if (i + 1) % compact_every == 0:
            compact_listings(spark, folder)
    return current_listings(spark, folder)
