"""Neighbourhood jobs: licences rated by their listings, area profiles and category saturation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import areas
from sitelens.plans.licences import PREPARED_LICENCES_SQL, prepared_licences
from sitelens.plans.listings import COMBINED_LISTINGS_SQL, combined_listings
from sitelens.plans.reviews import DISTINCT_REVIEWS_SQL, LEXICON_LABELS_SQL
from sitelens.sources.tables import read_table


def run_rate_licences_from_listings(spark: SparkSession, base: str) -> DataFrame:
    """Licensed food businesses with the rating and reviews of the listing at their street."""
    return areas.rate_licences(prepared_licences(spark, base), combined_listings(spark, base))


def run_neighbourhood_profile(spark: SparkSession, base: str) -> DataFrame:
    """Licences, listed places and review tone of every neighbourhood."""
    return areas.neighbourhood_profile(prepared_licences(spark, base), read_table(spark, base, "review_feed"), read_table(spark, base, "review_texts"))


def run_area_category_saturation(spark: SparkSession, base: str) -> DataFrame:
    """Crowded and open neighbourhoods per licence category."""
    return areas.category_saturation(prepared_licences(spark, base))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables.

def _street_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace(lower(split_part({column}, ',', 1)), '\\s+', ' ', 'g')), '')"


_LICENCES = f"SELECT DISTINCT ON (licence_rsn) *, {_street_sql('street')} AS st FROM ({PREPARED_LICENCES_SQL})"

RATED_LICENCES_SQL = f"""
WITH l AS ({_LICENCES}),
c AS (SELECT *, {_street_sql('address')} AS st FROM ({COMBINED_LISTINGS_SQL})),
m AS (SELECT l.licence_rsn, l.businessname, l.localarea, count(c.st) OVER (PARTITION BY licence_rsn) AS listings, c.business_name AS listing_name,
        coalesce(c.stars, l.stars) AS stars, coalesce(c.review_count, l.review_count) AS review_count,
        row_number() OVER (PARTITION BY licence_rsn ORDER BY c.review_count DESC, c.stars DESC, c.business_name NULLS LAST, c.address NULLS LAST) AS rn
      FROM l LEFT JOIN c USING (st)),
v AS (SELECT *, ln(1 + greatest(review_count, 1)) AS lv FROM m WHERE rn = 1),
e AS (SELECT min(lv) AS lo, max(lv) AS hi FROM v)
SELECT licence_rsn, businessname, localarea, listings, listing_name, stars, review_count,
       0.4 * (stars - 1) / 4 + 0.4 * CASE WHEN hi = lo THEN 0.5 ELSE (lv - lo) / (hi - lo) END + 0.1 AS success_score
FROM v, e
"""

NEIGHBOURHOOD_PROFILE_SQL = f"""
WITH l AS ({_LICENCES}),
c AS (SELECT localarea, primary_category, count(*) AS n FROM l GROUP BY ALL),
a AS (SELECT localarea, sum(n) AS licences, first(primary_category ORDER BY n DESC, primary_category) AS main_category FROM c GROUP BY 1),
m AS (SELECT DISTINCT localarea, place_key FROM l JOIN (SELECT place_key, {_street_sql('street')} AS st FROM review_feed) USING (st)),
r AS (SELECT d.place_key, rating, sentiment FROM ({DISTINCT_REVIEWS_SQL}) d
      JOIN (SELECT DISTINCT review_id, sentiment FROM ({LEXICON_LABELS_SQL})) USING (review_id)),
p AS (SELECT m.localarea, count(DISTINCT m.place_key) AS places, count(r.place_key) AS reviews, avg(rating) AS avg_rating,
        count(*) FILTER (sentiment = 'Positive') AS pos, count(*) FILTER (sentiment = 'Negative') AS neg FROM m LEFT JOIN r USING (place_key) GROUP BY 1)
SELECT a.localarea, CAST(licences AS BIGINT) AS licences, main_category, coalesce(places, 0) AS places, coalesce(reviews, 0) AS reviews, avg_rating,
       pos / nullif(reviews, 0) AS positive_share, neg / nullif(reviews, 0) AS negative_share
FROM a LEFT JOIN p ON a.localarea IS NOT DISTINCT FROM p.localarea
"""

CATEGORY_SATURATION_SQL = f"""
WITH l AS (SELECT * FROM ({_LICENCES}) WHERE latitude BETWEEN 49.0 AND 49.4 AND longitude BETWEEN -123.5 AND -122.8),
b AS (SELECT min(latitude) AS a, max(latitude) AS b, min(longitude) AS c, max(longitude) AS d FROM l),
g AS (SELECT localarea, primary_category, CASE WHEN a = b THEN 0 ELSE greatest(0, ceil((latitude - a) / ((b - a) / 20)) - 1) END AS i,
        CASE WHEN c = d THEN 0 ELSE greatest(0, ceil((longitude - c) / ((d - c) / 20)) - 1) END AS j FROM l, b WHERE localarea IS NOT NULL),
o AS (SELECT localarea, count(DISTINCT (least(i, 19), least(j, 19))) AS occupied_cells FROM g GROUP BY 1),
e AS (SELECT o.*, k.primary_category, occupied_cells * (b - a) / 20 * 111 * (d - c) / 20 * 111 * cos(radians((a + b) / 2)) AS area_km2,
        (SELECT count(*) FROM g WHERE g.localarea = o.localarea AND g.primary_category = k.primary_category) AS places
      FROM o, (SELECT DISTINCT primary_category FROM g) k, b),
f AS (SELECT *, places / nullif(area_km2, 0) AS density FROM e),
m AS (SELECT *, median(density) OVER (PARTITION BY primary_category) AS metro_median FROM f)
SELECT localarea, primary_category, places, occupied_cells, area_km2, density, metro_median, density / nullif(metro_median, 0) AS saturation,
       CAST(rank() OVER (PARTITION BY primary_category ORDER BY places / occupied_cells DESC) AS INTEGER) AS rank FROM m
"""
