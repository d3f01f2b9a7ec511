"""Listing feeds: conform two providers, merge them, score and geocode the places.

The first row per (business_name, address) is chosen with ``min_by`` over an
ordering struct.  That is an ordinary aggregate, so Spark combines it map-side
before the shuffle and a hot key (one place scraped millions of times, or the
all-null key) never lands in one task as a whole group would with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import STUDY_BOX, in_box
from sitelens.functions.parsing import full_address, plain_decimal

CANONICAL = ["business_name", "address", "city", "stars", "review_count", "primary_category",
             "price_level", "data_source"]


def conform_review_feed(feed: DataFrame) -> DataFrame:
    """Map the review feed's columns to canonical names, keeping its scrape time for ordering."""
    city = F.col("city") if "city" in feed.columns else F.lit("Vancouver")
    return feed.select(
        F.col("title").alias("business_name"),
        F.col("street").alias("address"),
        city.alias("city"),
        plain_decimal("totalScore").alias("stars"),
        plain_decimal("reviewsCount").try_cast("bigint").alias("review_count"),
        F.col("categoryName").alias("primary_category"),
        F.lit(2).cast("int").alias("price_level"),
        F.lit("google_reviews").alias("data_source"),
        F.lit(0).alias("_source_rank"),
        F.col("scraped_at").alias("_order_ts"),
        F.lit(None).cast("bigint").alias("_order_id"),
    )


def conform_overview_feed(feed: DataFrame, city: str = "Vancouver") -> DataFrame:
    """Map the overview feed's columns to canonical names; its rows follow the review feed."""
    return feed.select(
        F.col("name").alias("business_name"),
        F.col("address").alias("address"),
        F.lit(city).alias("city"),
        F.col("rating").cast("double").alias("stars"),
        F.col("reviews").cast("bigint").alias("review_count"),
        F.col("main_category").alias("primary_category"),
        F.lit(2).cast("int").alias("price_level"),
        F.lit("google_overview").alias("data_source"),
        F.lit(1).alias("_source_rank"),
        F.lit(None).cast("timestamp").alias("_order_ts"),
        F.col("listing_id").cast("bigint").alias("_order_id"),
    )


def first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """The payload of the first row per key under ``order``; null keys form one group.

    Implemented as ``min_by`` so that partial aggregation keeps skewed keys cheap.
    """
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload if c not in keys]),
                 F.struct(*[F.col(c) for c in order])).alias("_first"))
    return picked.select(*keys, "_first.*")


def resolve_category(df: DataFrame, columns: tuple[str, ...] = ("primary_category", "categories", "cuisine")) -> DataFrame:
    """``df`` with ``category`` from the first of ``columns`` that it has: the text before the first comma, trimmed.

    Rows without one drop, whatever other columns hold; so do all rows if no column exists.
    """
    source = next((F.col(c) for c in columns if c in df.columns), F.lit(None).cast("string"))
    category = F.regexp_replace(F.substring_index(source, ",", 1), r"^\s+|\s+$", "")
    return df.withColumn("category", category).where("category <> ''")


def valid_ratings(df: DataFrame) -> DataFrame:
    """Keep 0 < stars <= 5 and review_count >= 0; nulls drop."""
    return df.where((F.col("stars") > 0) & (F.col("stars") <= 5) & (F.col("review_count") >= 0))


def combine_listings(review_feed: DataFrame, overview_feed: DataFrame) -> DataFrame:
    """One clean table of rated places from both feeds.

    Rows are ordered review feed first (by scrape time) then overview (by
    listing id); the first row per exact (business_name, address) wins, and
    only then are invalid ratings dropped, so an invalid first row hides a
    valid later one.
    """
    rows = conform_review_feed(review_feed).unionByName(conform_overview_feed(overview_feed))
    # Rows that tie on the feed order are told apart by their values (nulls first), so reruns agree.
    order = ["_source_rank", "_order_ts", "_order_id", "stars", "review_count", "primary_category", "city"]
    first = first_per_key(rows, ["business_name", "address"], order, CANONICAL)
    return valid_ratings(first).select(*CANONICAL)


def log_volume(review_count: Column, clamp: bool = True) -> Column:
    """``ln(1 + r)``; with ``clamp``, null and counts below 1 count as 1."""
    r = review_count.cast("double")
    if clamp:
        r = F.when(r.isNull() | (r < 1), F.lit(1.0)).otherwise(r)
    return F.log1p(r)


def with_success_score(df: DataFrame, stars: str = "stars", review_count: str = "review_count",
                       out: str = "success_score") -> DataFrame:
    """Add the 0-to-1 success score: 0.4 rating term + 0.4 volume term + 0.1.

    The volume term is min-max scaled over the whole table; the min and max are
    scalar subqueries, so the table is scanned twice and nothing is collected.
    """
    lv = log_volume(F.col(review_count))
    with_lv = df.withColumn("_lv", lv)
    lo = with_lv.select(F.min("_lv")).scalar()
    hi = with_lv.select(F.max("_lv")).scalar()
    volume = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("_lv") - lo) / (hi - lo))
    rating = F.coalesce((F.col(stars) - 1.0) / 4.0, F.lit(0.5))
    return with_lv.withColumn(out, 0.4 * rating + 0.4 * volume + 0.2 * 0.5).drop("_lv")


def geocode_status(listings: DataFrame, gazetteer: DataFrame,
                   box: tuple[float, float, float, float] = STUDY_BOX) -> DataFrame:
    """Left-join listings to the gazetteer by exact full address and classify each outcome.

    ``geocode_status`` is one of no_address, not_found, outside_box, geocoded.
    The gazetteer holds one row per address; Spark's adaptive planner turns the
    join into a broadcast only when the measured gazetteer side is small.
    """
    keyed = listings.withColumn("full_address", full_address("address", "city"))
    gaz = gazetteer.select(F.col("full_address").alias("_ga"), F.col("latitude").alias("latitude"),
                           F.col("longitude").alias("longitude"))
    joined = keyed.join(gaz, keyed["full_address"] == gaz["_ga"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    status = (
        F.when(F.col("full_address").isNull(), "no_address")
        .when(F.col("_ga").isNull() | lat.isNull() | lon.isNull(), "not_found")
        .when(~in_box(lat, lon, box), "outside_box")
        .otherwise("geocoded")
    )
    return joined.withColumn("geocode_status", status).drop("_ga")


def geocode_listings(listings: DataFrame, gazetteer: DataFrame,
                     box: tuple[float, float, float, float] = STUDY_BOX) -> DataFrame:
    """Listings with coordinates that fall inside the study box."""
    cols = ["business_name", "address", "city", "full_address", "latitude", "longitude", "stars",
            "review_count", "primary_category", "price_level", "data_source"]
    return geocode_status(listings, gazetteer, box).where(F.col("geocode_status") == "geocoded").select(*cols)


def geocode_miss_report(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per feed: listings and how many had no address, no match, a point outside the box, or a point."""
    s = F.col("geocode_status")
    return geocode_status(listings, gazetteer).groupBy("data_source").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(s == "no_address").alias("no_address"),
        F.count_if(s == "not_found").alias("not_found"),
        F.count_if(s == "outside_box").alias("outside_box"),
        F.count_if(s == "geocoded").alias("geocoded"),
    )
