"""Streaming and incremental jobs over the review texts and the scrape feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import job_folder, run_folder
from sitelens.sources.tables import read_table
from sitelens.streaming import listings as SL
from sitelens.streaming import reviews as SR


def run_review_sentiment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the review files into per-place sentiment rows; a later run reads only the files added since."""
    out = job_folder(spark, "review_sentiment_stream", base)
    return SR.sentiment_stream(spark, base, f"{out}/table", f"{out}/checkpoint")


def run_daily_review_volume_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the review files into daily volumes per place; a later run reads only the files added since."""
    out = job_folder(spark, "daily_review_volume_stream", base)
    return SR.daily_volume_stream(spark, base, f"{out}/table", f"{out}/checkpoint")


def run_latest_listing_upsert(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "latest_listings")
    return SL.upsert_feed(spark, read_table(spark, base, "review_feed"), out).drop("categories", "price")


DAILY_REVIEW_VOLUME_SQL = """
SELECT place_key, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS reviews, avg(rating) AS avg_rating
FROM (SELECT DISTINCT ON (review_id) * FROM review_texts) GROUP BY ALL
"""


