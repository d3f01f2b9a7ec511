"""Licence jobs: active food businesses, status spellings, area mix and competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import FOOD_KEYWORDS
from sitelens.operators import licences as LI
from sitelens.operators import spatial
from sitelens.sources.tables import read_table


def prepared_licences(spark: SparkSession, base: str) -> DataFrame:
    return LI.prepare_licences(read_table(spark, base, "licences"))


def run_prepare_licences(spark: SparkSession, base: str) -> DataFrame:
    return prepared_licences(spark, base)


def run_licence_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return LI.licence_status_summary(read_table(spark, base, "licences"))


def run_licence_area_competition(spark: SparkSession, base: str) -> DataFrame:
    return LI.licence_area_competition(prepared_licences(spark, base))


def run_competitor_counts(spark: SparkSession, base: str) -> DataFrame:
    counted = spatial.with_competitor_counts(prepared_licences(spark, base))
    return counted.select("licence_rsn", "latitude", "longitude", "primary_category", "competitor_count",
                          "similar_cuisine_count")


def run_licence_opening_trend(spark: SparkSession, base: str) -> DataFrame:
    """Food licences issued per local area and year, with the change from the year before."""
    return LI.opening_trend(read_table(spark, base, "licences"))


def run_grid_density(spark: SparkSession, base: str) -> DataFrame:
    rows = prepared_licences(spark, base).select("licence_rsn", "latitude", "longitude")
    return spatial.grid_density(rows)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables.

_FOOD_MATCH = " OR ".join(f"contains(lower(businesstype), '{w}')" for w in FOOD_KEYWORDS)


def _count_sql(text: str, words) -> str:
    return " + ".join(f"CASE WHEN contains({text}, '{w}') THEN 1 ELSE 0 END" for w in words)


_NAMES = "lower(coalesce(businessname, 'none') || chr(1) || coalesce(businesstype, 'none'))"
_P = _count_sql(_NAMES, ("premium", "fine", "gourmet", "fresh", "best", "quality", "organic"))
_N = _count_sql(_NAMES, ("fast", "quick", "cheap", "budget"))

PREPARED_LICENCES_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN geometry.type = 'Point' THEN geometry.coordinates[2] END AS latitude,
            CASE WHEN geometry.type = 'Point' THEN geometry.coordinates[1] END AS longitude,
            ({_P}) AS p, ({_N}) AS n
  FROM licences
  WHERE ({_FOOD_MATCH}) AND lower(status) IN ('issued', 'active')
)
SELECT licence_rsn, businessname, businesstype, status, localarea, street, city, latitude, longitude,
       trim(split_part(businesstype, ',', 1)) AS primary_category, 4.0 AS stars, CAST(10 AS BIGINT) AS review_count,
       CAST(2 AS INTEGER) AS price_level,
       CASE WHEN p > n THEN 'Positive' WHEN n > p THEN 'Negative' ELSE 'Neutral' END AS sentiment_label,
       least(0.9, greatest(0.1, CASE WHEN p > n THEN 0.65 + 0.05 * p WHEN n > p THEN 0.35 - 0.05 * n ELSE 0.5 END))
         AS sentiment_score,
       CASE WHEN p > n THEN 0.7 WHEN n > p THEN 0.65 ELSE 0.6 END AS sentiment_confidence
FROM k WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

LICENCE_STATUS_SQL = """
SELECT status, count(*) AS licences, coalesce(lower(status) IN ('issued', 'active'), false) AS kept
FROM licences GROUP BY status
"""

LICENCE_AREA_MIX_SQL = f"""
WITH d AS (SELECT DISTINCT ON (licence_rsn) * FROM ({PREPARED_LICENCES_SQL})),
c AS (SELECT localarea, primary_category, count(*) AS licences FROM d GROUP BY ALL)
SELECT localarea, primary_category, licences,
       licences / sum(licences) OVER (PARTITION BY localarea) AS area_share FROM c
"""

# Brute force over all pairs, by the same ellipsoidal chord test as the job.
_ECEF = """
  6378137.0 / sqrt(1 - 6.69437999014e-3 * pow(sin(radians(latitude)), 2)) AS nrad,
  radians(latitude) AS phi, radians(longitude) AS lam"""

LICENCE_COMPETITION_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({PREPARED_LICENCES_SQL})),
e AS (SELECT rid, licence_rsn, latitude, longitude, primary_category,
             nrad * cos(phi) * cos(lam) AS x, nrad * cos(phi) * sin(lam) AS y,
             nrad * (1 - 6.69437999014e-3) * sin(phi) AS z
      FROM (SELECT *, {_ECEF} FROM p))
SELECT a.licence_rsn, a.latitude, a.longitude, a.primary_category,
       count(b.rid) AS competitor_count,
       count(b.rid) FILTER (WHERE a.primary_category = b.primary_category) AS similar_cuisine_count
FROM e a LEFT JOIN e b
  ON a.rid <> b.rid AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2) <= 250000.0
GROUP BY a.rid, a.licence_rsn, a.latitude, a.longitude, a.primary_category
"""

LICENCE_GRID_SQL = f"""
WITH p AS (SELECT licence_rsn, latitude, longitude FROM ({PREPARED_LICENCES_SQL})),
m AS (SELECT min(latitude) AS alo, max(latitude) AS ahi, min(longitude) AS olo, max(longitude) AS ohi FROM p),
b AS (SELECT p.*,
        CAST(CASE WHEN ahi = alo THEN 0 ELSE least(19, greatest(0, ceil((latitude - alo) / ((ahi - alo) / 20.0)) - 1)) END AS INTEGER) AS lat_bin,
        CAST(CASE WHEN ohi = olo THEN 0 ELSE least(19, greatest(0, ceil((longitude - olo) / ((ohi - olo) / 20.0)) - 1)) END AS INTEGER) AS lon_bin
      FROM p, m)
SELECT licence_rsn, latitude, longitude, lat_bin, lon_bin,
       count(*) OVER (PARTITION BY lat_bin, lon_bin) - 1 AS grid_competitor_count,
       count(*) OVER (PARTITION BY lat_bin, lon_bin) // 2 AS grid_similar_count
FROM b
"""

LICENCE_OPENINGS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (licence_rsn) licence_rsn, localarea, status, issueddate FROM licences
           WHERE ({_FOOD_MATCH}) AND issueddate IS NOT NULL),
y AS (SELECT localarea, CAST(year(issueddate AT TIME ZONE 'UTC') AS INTEGER) AS issue_year, count(*) AS opened,
             count(*) FILTER (WHERE lower(status) IN ('issued', 'active')) AS still_active
      FROM d GROUP BY ALL)
SELECT a.localarea, a.issue_year, a.opened, a.still_active, coalesce(b.opened, 0) AS prior_opened,
       a.opened - coalesce(b.opened, 0) AS change
FROM y a LEFT JOIN y b ON a.localarea IS NOT DISTINCT FROM b.localarea AND b.issue_year = a.issue_year - 1
"""
