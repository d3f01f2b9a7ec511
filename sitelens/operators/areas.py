"""Neighbourhood profiles: licences, the listings at their streets, reviews, and how crowded each category is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import in_box
from sitelens.operators.listings import with_success_score
from sitelens.operators.reviews import distinct_reviews, lexicon_sentiment
from sitelens.operators.spatial import axis_bin

KM_PER_DEGREE = 111.0


def street_key(address: Column) -> Column:
    """An address's text before the first comma in lower case, with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(F.substring_index(address, ",", 1)), r"\s+", " ")), F.lit(""))


def rate_licences(licences: DataFrame, listings: DataFrame) -> DataFrame:
    """Each licence once with the most reviewed listing at its street, how many there are, and a success score.

    Ties go to more stars, then to the first name and address.  Without a listing the licence's assumed stars and reviews stay.
    Listings shrink to one row per street before the join, so a street shared by many businesses multiplies nothing.
    """
    order = F.struct((-F.col("review_count")).alias("r"), (-F.col("stars")).alias("s"), F.col("business_name").isNull().alias("no_name"), "business_name",
                     F.col("address").isNull().alias("no_address"), "address")
    streets = listings.withColumn("_street", street_key(F.col("address"))).where("_street IS NOT NULL").groupBy("_street").agg(
        F.count(F.lit(1)).alias("listings"), F.min_by(F.struct("business_name", "stars", "review_count"), order).alias("_best"))
    rated = licences.dropDuplicates(["licence_rsn"]).withColumn("_street", street_key(F.col("street"))).join(streets, "_street", "left")
    return with_success_score(rated.select(
        "licence_rsn", "businessname", "localarea", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.col("_best.business_name").alias("listing_name"), F.coalesce("_best.stars", "stars").alias("stars"),
        F.coalesce("_best.review_count", "review_count").alias("review_count")))


def neighbourhood_profile(licences: DataFrame, feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per local area (null is one): licences and their main category, listed places, and the number and tone of their reviews.

    A place belongs to every area with a licence at one of its streets, and counts once in each, as do its reviews.  Reviews
    shrink to one row per place before they meet the areas.
    """
    licences = licences.dropDuplicates(["licence_rsn"]).select("localarea", "primary_category", street_key(F.col("street")).alias("_street"))
    by_category = licences.groupBy("localarea", "primary_category").agg(F.count(F.lit(1)).alias("n"))
    areas = by_category.groupBy("localarea").agg(
        F.sum("n").alias("licences"), F.min_by("primary_category", F.struct((-F.col("n")).alias("n"), "primary_category")).alias("main_category"))

    addresses = feed.select("place_key", street_key(F.col("street")).alias("_street")).where("_street IS NOT NULL").distinct()
    members = addresses.join(licences.select("localarea", "_street").distinct(), "_street").select("localarea", "place_key").distinct()
    labelled = lexicon_sentiment(distinct_reviews(reviews.select("review_id", "place_key", "text", "rating")))
    per_place = labelled.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"), F.count_if(F.col("sentiment") == "Negative").alias("negative"))
    found = members.join(per_place, "place_key", "left").groupBy(F.col("localarea").alias("_area")).agg(
        F.count(F.lit(1)).alias("places"), *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars", "positive", "negative")])
    return areas.join(found, F.col("localarea").eqNullSafe(F.col("_area")), "left").select(
        "localarea", "licences", "main_category", F.coalesce("places", F.lit(0)).alias("places"), F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.try_divide("stars", "rated").alias("avg_rating"), F.try_divide("positive", "reviews").alias("positive_share"),
        F.try_divide("negative", "reviews").alias("negative_share"))


def category_saturation(licences: DataFrame, bins: int = 20) -> DataFrame:
    """Per local area and category: places per square kilometre of the area's occupied cells, against the median over all areas.

    Cells are those of a grid over all places in the study box.  Areas without a category count as 0 in its median.  ``rank`` orders the areas of a
    category, most crowded first; ties share a rank.
    """
    places = licences.dropDuplicates(["licence_rsn"]).where(in_box(F.col("latitude"), F.col("longitude")))
    low, high = ([places.select(f(c)).scalar() for c in ("latitude", "longitude")] for f in (F.min, F.max))
    height, width = ((b - a) / bins * KM_PER_DEGREE for a, b in zip(low, high))
    cell_km2 = height * width * F.cos(F.radians((low[0] + high[0]) / 2))
    located = places.where("localarea IS NOT NULL").select(
        "localarea", "primary_category", axis_bin("latitude", low[0], high[0], bins).alias("_i"), axis_bin("longitude", low[1], high[1], bins).alias("_j"))
    counts = located.groupBy("localarea", "primary_category", "_i", "_j").agg(F.count(F.lit(1)).alias("n"))
    areas = counts.groupBy("localarea").agg(F.count_distinct("_i", "_j").alias("occupied_cells"))
    categories = counts.select(F.array_sort(F.collect_set("primary_category"))).scalar()
    every = areas.select("*", F.explode(categories).alias("primary_category"), (F.col("occupied_cells") * cell_km2).alias("area_km2"))
    found = every.join(counts.groupBy("localarea", "primary_category").agg(F.sum("n").alias("places")), ["localarea", "primary_category"], "left")
    found = found.withColumn("places", F.coalesce("places", F.lit(0))).withColumn("density", F.try_divide("places", "area_km2"))
    medians = found.groupBy("primary_category").agg(F.median("density").alias("metro_median"))
    by_share = Window.partitionBy("primary_category").orderBy(F.desc(F.col("places") / F.col("occupied_cells")))
    return found.join(medians, "primary_category").select(
        "localarea", "primary_category", "places", "occupied_cells", "area_km2", "density", "metro_median",
        F.try_divide("density", "metro_median").alias("saturation"), F.rank().over(by_share).cast("int").alias("rank"))
