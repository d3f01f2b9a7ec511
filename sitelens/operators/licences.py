"""The city licence register: active food businesses with a point, category and name sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.parsing import utc_date
from sitelens.functions.text import FOOD_KEYWORDS, contains_any, name_sentiment

ACTIVE_STATUSES = ("issued", "active")

LICENCE_COLUMNS = ["licence_rsn", "businessname", "businesstype", "status", "localarea", "street", "city",
                   "latitude", "longitude", "primary_category", "stars", "review_count", "price_level",
                   "sentiment_label", "sentiment_score", "sentiment_confidence"]


def status_kept(status) -> F.Column:
    """Lower-cased status is exactly one of the active statuses; no trimming; null is not kept."""
    return F.coalesce(F.lower(status).isin(*ACTIVE_STATUSES), F.lit(False))


def point_coordinates(geometry: str = "geometry") -> tuple[F.Column, F.Column]:
    """(latitude, longitude) of a GeoJSON Point struct; null for other geometry types."""
    g = F.col(geometry)
    is_point = g["type"] == "Point"
    return (F.when(is_point, F.get(g["coordinates"], 1)), F.when(is_point, F.get(g["coordinates"], 0)))


def prepare_licences(licences: DataFrame, keywords: Sequence[str] = FOOD_KEYWORDS) -> DataFrame:
    """Active food licences with coordinates, category, default attributes and name sentiment.

    Every step is a per-row filter or projection, so the plan has no shuffle and
    the filters on type and status run right after the Parquet scan.
    """
    lat, lon = point_coordinates()
    kept = licences.where(contains_any(F.col("businesstype"), keywords)).where(status_kept(F.col("status")))
    located = kept.select("*", lat.alias("latitude"), lon.alias("longitude")) \
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    names = F.concat_ws("\u0001", F.coalesce(F.col("businessname"), F.lit("none")),
                        F.coalesce(F.col("businesstype"), F.lit("none")))
    s = name_sentiment(names)
    category = F.regexp_replace(F.substring_index(F.col("businesstype"), ",", 1), r"^\s+|\s+$", "")
    return located.select(
        "licence_rsn", "businessname", "businesstype", "status", "localarea", "street", "city",
        "latitude", "longitude",
        category.alias("primary_category"),
        F.lit(4.0).alias("stars"),
        F.lit(10).cast("bigint").alias("review_count"),
        F.lit(2).cast("int").alias("price_level"),
        s["label"].alias("sentiment_label"),
        s["score"].alias("sentiment_score"),
        s["confidence"].alias("sentiment_confidence"),
    )


def licence_status_summary(licences: DataFrame) -> DataFrame:
    """Rows per status spelling, and whether that spelling passes the active filter."""
    return licences.groupBy("status").agg(F.count(F.lit(1)).alias("licences")) \
        .select("status", "licences", status_kept(F.col("status")).alias("kept"))


def licence_area_competition(prepared: DataFrame) -> DataFrame:
    """Licences per (local area, category) and the category's share of its area; copies count once."""
    distinct = prepared.dropDuplicates(["licence_rsn"])
    counts = distinct.groupBy("localarea", "primary_category").agg(F.count(F.lit(1)).alias("licences"))
    area = Window.partitionBy("localarea")
    return counts.select("localarea", "primary_category", "licences",
                         (F.col("licences") / F.sum("licences").over(area)).alias("area_share"))


def opening_trend(licences: DataFrame, keywords: Sequence[str] = FOOD_KEYWORDS) -> DataFrame:
    """Food licences issued per local area and UTC issue year, with the change from the year before.

    Counts distinct licences of a food business type whatever their status
    now (a licence opened in a year stays an opening of that year), and how
    many of them are still active.  ``prior_opened`` is the previous calendar
    year's count in the same area, 0 when that year had none, and ``change``
    the difference.  Licences without an issue date are left out.  Copies
    collapse before the per-area aggregate, and the per-area window only sees
    one row per year, so a district holding a third of the register is no
    hotter than any other.
    """
    food = licences.where(contains_any(F.col("businesstype"), keywords) & F.col("issueddate").isNotNull())
    distinct = food.select("licence_rsn", "localarea", "status", "issueddate").dropDuplicates(["licence_rsn"])
    year = F.year(utc_date("issueddate"))
    per_year = distinct.groupBy("localarea", year.alias("issue_year")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(status_kept(F.col("status"))).alias("still_active"))
    prev = Window.partitionBy("localarea").orderBy("issue_year").rangeBetween(-1, -1)
    out = per_year.withColumn("prior_opened", F.coalesce(F.sum("opened").over(prev), F.lit(0)).cast("bigint"))
    return out.select("localarea", F.col("issue_year").cast("int").alias("issue_year"), "opened", "still_active",
                      "prior_opened", (F.col("opened") - F.col("prior_opened")).alias("change"))
