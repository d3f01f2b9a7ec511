"""Listing jobs: combine the feeds, score, profile and geocode the places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.scoring import score_band
from sitelens.operators import listings as L
from sitelens.operators import stats
from sitelens.plans.catalog import published
from sitelens.sources.tables import read_table


def combined_listings(spark: SparkSession, base: str) -> DataFrame:
    """The merged, deduplicated and rating-checked listings, published once per session."""
    return published(spark, "combined_listings", base, ("review_feed", "overview_feed"),
                     lambda: L.combine_listings(read_table(spark, base, "review_feed"),
                                                read_table(spark, base, "overview_feed")))


def run_combine_listings(spark: SparkSession, base: str) -> DataFrame:
    """Merge both feeds into one table written to the shared folder."""
    return combined_listings(spark, base)


def scored_listings(spark: SparkSession, base: str) -> DataFrame:
    return L.with_success_score(combined_listings(spark, base))


def run_success_scores(spark: SparkSession, base: str) -> DataFrame:
    return scored_listings(spark, base).select("business_name", "address", "stars", "review_count", "success_score")


def run_score_bands(spark: SparkSession, base: str) -> DataFrame:
    banded = scored_listings(spark, base).select(score_band(F.col("success_score")).alias("band")) \
        .where(F.col("band").isNotNull())
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("places"))
    total = banded.select(F.count(F.lit(1))).scalar()
    return counts.select("band", "places", (F.col("places") / total).alias("share"))


def run_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return stats.ranked_counts(combined_listings(spark, base), "primary_category")


def run_label_encode_categories(spark: SparkSession, base: str) -> DataFrame:
    return stats.sorted_codes(combined_listings(spark, base), "primary_category")


def run_describe_success(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe(scored_listings(spark, base), "success_score")


def run_success_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.histogram(scored_listings(spark, base), "success_score", bins=30)


def run_review_count_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.box_stats(combined_listings(spark, base), "review_count", by="primary_category")


def geocoded_listings(spark: SparkSession, base: str) -> DataFrame:
    return L.geocode_listings(combined_listings(spark, base), read_table(spark, base, "gazetteer"))


def run_geocode_listings(spark: SparkSession, base: str) -> DataFrame:
    return geocoded_listings(spark, base)


def run_geocode_miss_report(spark: SparkSession, base: str) -> DataFrame:
    return L.geocode_miss_report(combined_listings(spark, base), read_table(spark, base, "gazetteer"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables.

PLAIN_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

COMBINED_LISTINGS_SQL = f"""
WITH feeds AS (
  SELECT title AS business_name, street AS address, city,
         CASE WHEN regexp_matches(totalScore, {PLAIN_DECIMAL_SQL}) THEN CAST(totalScore AS DOUBLE) END AS stars,
         CAST(trunc(CASE WHEN regexp_matches(reviewsCount, {PLAIN_DECIMAL_SQL}) THEN CAST(reviewsCount AS DOUBLE) END) AS BIGINT) AS review_count,
         categoryName AS primary_category, CAST(2 AS INTEGER) AS price_level, 'google_reviews' AS data_source,
         0 AS src, scraped_at AS ts, CAST(NULL AS BIGINT) AS lid
  FROM review_feed
  UNION ALL
  SELECT name, address, 'Vancouver', CAST(rating AS DOUBLE), CAST(reviews AS BIGINT), main_category,
         CAST(2 AS INTEGER), 'google_overview', 1, NULL, listing_id
  FROM overview_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_name, address ORDER BY src, ts, lid, stars NULLS FIRST, review_count NULLS FIRST,
                                    primary_category NULLS FIRST, city NULLS FIRST) AS rn FROM feeds
)
SELECT business_name, address, city, stars, review_count, primary_category, price_level, data_source
FROM ranked WHERE rn = 1 AND stars > 0 AND stars <= 5 AND review_count >= 0
"""

SUCCESS_SCORES_SQL = f"""
WITH c AS ({COMBINED_LISTINGS_SQL}),
v AS (SELECT *, ln(1 + CASE WHEN review_count IS NULL OR review_count < 1 THEN 1 ELSE review_count END) AS lv FROM c),
m AS (SELECT min(lv) AS lo, max(lv) AS hi FROM v)
SELECT business_name, address, stars, review_count,
       0.4 * coalesce((stars - 1) / 4, 0.5)
       + 0.4 * CASE WHEN hi = lo THEN 0.5 ELSE (lv - lo) / (hi - lo) END + 0.1 AS success_score
FROM v, m
"""

SCORE_BANDS_SQL = f"""
WITH s AS ({SUCCESS_SCORES_SQL}),
b AS (SELECT CASE WHEN success_score > 0 AND success_score <= 0.3 THEN 'Low'
                  WHEN success_score > 0.3 AND success_score <= 0.6 THEN 'Medium'
                  WHEN success_score > 0.6 AND success_score <= 1 THEN 'High' END AS band FROM s)
SELECT band, count(*) AS places, count(*) / sum(count(*)) OVER () AS share
FROM b WHERE band IS NOT NULL GROUP BY band
"""

CATEGORY_COUNTS_SQL = f"""
WITH c AS ({COMBINED_LISTINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, primary_category) AS INTEGER) AS rank,
       primary_category, count(*) AS places
FROM c WHERE primary_category IS NOT NULL GROUP BY primary_category
"""

CATEGORY_CODES_SQL = f"""
WITH c AS ({COMBINED_LISTINGS_SQL})
SELECT primary_category,
       CAST(row_number() OVER (ORDER BY CAST(primary_category AS BLOB)) - 1 AS INTEGER) AS code,
       count(*) AS places
FROM c WHERE primary_category IS NOT NULL GROUP BY primary_category
"""

SUCCESS_SUMMARY_SQL = f"""
WITH s AS ({SUCCESS_SCORES_SQL})
SELECT count(success_score) AS count, avg(success_score) AS mean, stddev_samp(success_score) AS std,
       min(success_score) AS min, quantile_cont(success_score, 0.25) AS q25,
       quantile_cont(success_score, 0.5) AS q50, quantile_cont(success_score, 0.75) AS q75,
       max(success_score) AS max
FROM s WHERE success_score IS NOT NULL
"""

SUCCESS_HISTOGRAM_SQL = f"""
WITH s AS (SELECT success_score AS v FROM ({SUCCESS_SCORES_SQL}) WHERE success_score IS NOT NULL),
m AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM s),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / w) AS INTEGER), 29) END AS bin FROM s, m),
frame AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i), m WHERE i < CASE WHEN hi = lo THEN 1 ELSE 30 END)
SELECT frame.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + frame.bin * w END AS lo,
       CASE WHEN hi = lo THEN hi WHEN frame.bin = 29 THEN hi ELSE lo + (frame.bin + 1) * w END AS hi,
       (SELECT count(*) FROM b WHERE b.bin = frame.bin) AS count
FROM frame, m
"""

REVIEW_COUNT_BOX_SQL = f"""
WITH c AS (SELECT primary_category, CAST(review_count AS DOUBLE) AS v FROM ({COMBINED_LISTINGS_SQL})
           WHERE review_count IS NOT NULL),
g AS (SELECT CAST(NULL AS VARCHAR) AS grp, v FROM c
      UNION ALL SELECT primary_category, v FROM c WHERE primary_category IS NOT NULL),
q AS (SELECT grp, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY grp)
SELECT q.grp AS "group", any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM g JOIN q ON g.grp IS NOT DISTINCT FROM q.grp GROUP BY q.grp
"""

GEOCODE_STATUS_SQL = f"""
WITH c AS ({COMBINED_LISTINGS_SQL}),
k AS (SELECT *, address || ', ' || city || ', BC' AS full_address FROM c)
SELECT k.*, g.latitude, g.longitude, g.full_address AS ga,
       CASE WHEN k.full_address IS NULL THEN 'no_address'
            WHEN g.full_address IS NULL OR g.latitude IS NULL OR g.longitude IS NULL THEN 'not_found'
            WHEN NOT (g.latitude BETWEEN 49.0 AND 49.4 AND g.longitude BETWEEN -123.5 AND -122.8) THEN 'outside_box'
            ELSE 'geocoded' END AS status
FROM k LEFT JOIN gazetteer g ON k.full_address = g.full_address
"""

GEOCODED_LISTINGS_SQL = f"""
SELECT business_name, address, city, full_address, latitude, longitude, stars, review_count,
       primary_category, price_level, data_source
FROM ({GEOCODE_STATUS_SQL}) WHERE status = 'geocoded'
"""

GEOCODE_MISSES_SQL = f"""
SELECT data_source, count(*) AS listings,
       count(*) FILTER (WHERE status = 'no_address') AS no_address,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       count(*) FILTER (WHERE status = 'outside_box') AS outside_box,
       count(*) FILTER (WHERE status = 'geocoded') AS geocoded
FROM ({GEOCODE_STATUS_SQL}) GROUP BY data_source
"""
