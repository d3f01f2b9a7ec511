"""Review text: lexicon labels, per-place rollups and listing joins.

``review_texts`` is the largest table and is skewed (one place holds about a
tenth of the rows).  Every per-place result is an algebraic aggregate, which
Spark combines map-side, and joins to listings happen only after the reviews
are reduced to one row per place, so the hot key never crosses a shuffle as a
whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.parsing import plain_decimal, utc_date
from sitelens.functions.scoring import confidence_score
from sitelens.functions.text import lexicon_label
from sitelens.operators.listings import first_per_key

LABELS = ("Positive", "Negative", "Neutral")
FEED_COLUMNS = ["place_key", "title", "totalScore", "reviewsCount", "categoryName", "categories", "street",
                "city", "price", "scraped_at"]


def lexicon_sentiment(reviews: DataFrame, text: str = "text") -> DataFrame:
    """Every review with its lexicon sentiment, score and confidence (null text counts as '')."""
    s = lexicon_label(F.col(text))
    return reviews.select("*", s["sentiment"].alias("sentiment"), s["score"].alias("score"),
                          s["confidence"].alias("confidence"))


def with_confidence_score(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("confidence_score", confidence_score(F.col("sentiment"), F.col("confidence")))


def sentiment_rollup(labelled: DataFrame, key: str = "place_key") -> DataFrame:
    """Per key: mean score, sample std (0 for one review), count, mean confidence, label counts and shares."""
    agg = labelled.groupBy(key).agg(
        F.avg("score").alias("avg_sentiment_score"),
        F.stddev_samp("score").alias("_std"),
        F.count(F.lit(1)).alias("sentiment_review_count"),
        F.avg("confidence").alias("avg_sentiment_confidence"),
        *[F.count_if(F.col("sentiment") == lab).alias(f"{lab.lower()}_count") for lab in LABELS],
    )
    n = F.col("sentiment_review_count")
    return agg.select(
        key, "avg_sentiment_score",
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("_std")).alias("sentiment_score_std"),
        "sentiment_review_count", "avg_sentiment_confidence",
        *[f"{lab.lower()}_count" for lab in LABELS],
        *[F.round(100.0 * F.col(f"{lab.lower()}_count") / n, 2).alias(f"{lab.lower()}_pct") for lab in LABELS],
    )


def latest_listing(feed: DataFrame) -> DataFrame:
    """The latest-scraped feed row per place key; differing rows tied on time are told apart by value."""
    order = ["scraped_at", "title", "totalScore", "reviewsCount", "categoryName", "street", "city"]
    cols = [c for c in FEED_COLUMNS if c in feed.columns]
    neg = feed.select(*cols, *[F.col(c).alias(f"_o_{c}") for c in order])
    # Latest wins: invert the time so that min_by picks the greatest scrape.
    neg = neg.withColumn("_o_scraped_at", -F.unix_micros("_o_scraped_at"))
    return first_per_key(neg, ["place_key"], [f"_o_{c}" for c in order], cols)


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (rows equal in review_id are copies)."""
    return reviews.dropDuplicates(["review_id"])


def listing_sentiment(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest listing of every feed place with its review sentiment; places without reviews get zeros."""
    rollup = sentiment_rollup(lexicon_sentiment(reviews))
    cols = ["avg_sentiment_score", "sentiment_score_std", "sentiment_review_count", "avg_sentiment_confidence",
            "positive_pct", "negative_pct", "neutral_pct"]
    joined = latest_listing(feed).select("place_key", "title").join(rollup.select("place_key", *cols),
                                                                  "place_key", "left")
    return joined.select("place_key", "title", *[
        F.coalesce(F.col(c), F.lit(0).cast("bigint" if c == "sentiment_review_count" else "double")).alias(c)
        for c in cols])


def per_place_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews reduced to one row per place: count, rating sum and rated count."""
    return distinct_reviews(reviews).groupBy("place_key").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rated"))


def category_review_ratings(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    per_place = per_place_reviews(reviews)
    cats = latest_listing(feed).select("place_key", F.col("categoryName").alias("category"))
    j = per_place.join(cats, "place_key")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("places"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("_rating_sum"), F.sum("_rated")).alias("avg_rating"))


def approx_rating_quantiles(reviews: DataFrame, min_reviews: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 of ratings per place with at least ``min_reviews`` rated rows.

    ``percentile_approx`` keeps a bounded summary per group and merges
    summaries across partitions, so a hot place costs no more memory than a
    quiet one; rank error is at most 1/accuracy of the count.
    """
    rated = reviews.where(F.col("rating").isNotNull())
    agg = rated.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx(F.col("rating").cast("double"), [0.5, 0.9], accuracy).alias("_q"))
    return agg.where(F.col("reviews") >= min_reviews).select(
        "place_key", "reviews", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_reviewed_places(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct places per (language, UTC month) by HyperLogLog++, with exact review counts."""
    month = F.trunc(utc_date("published_at"), "month")
    return reviews.groupBy("lang", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("place_key", rsd).alias("places"))


def late_review_report(reviews: DataFrame, late_days: float = 7.0) -> DataFrame:
    delay = (F.unix_micros("fetched_at") - F.unix_micros("published_at")) / F.lit(86_400_000_000.0)
    d = distinct_reviews(reviews).select("lang", delay.alias("_d"))
    return d.groupBy("lang").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("_d") > late_days).alias("late_reviews"),
        F.max("_d").alias("max_delay_days")).select(
        "lang", "reviews", "late_reviews", (F.col("late_reviews") / F.col("reviews")).alias("late_share"),
        "max_delay_days")


def top_reviewed_places(feed: DataFrame, reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k places with most distinct reviews (ties by key), with listing title and mean rating."""
    top = per_place_reviews(reviews).orderBy(F.col("reviews").desc(), F.col("place_key")).limit(k)
    titles = latest_listing(feed).select("place_key", "title")
    j = top.join(titles, "place_key", "left")
    w = Window.orderBy(F.col("reviews").desc(), F.col("place_key"))
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "place_key", "reviews", "title",
                    F.try_divide(F.col("_rating_sum"), F.col("_rated")).alias("avg_rating"))


def review_language_mix(reviews: DataFrame) -> DataFrame:
    counts = distinct_reviews(reviews).groupBy("place_key", "lang").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("place_key")
    return counts.select("place_key", "lang", "reviews", (F.col("reviews") / F.sum("reviews").over(w)).alias("share"))


def listing_rating_drift(feed: DataFrame) -> DataFrame:
    """First and latest parsed rating per place, for places scraped with a score at two or more times.

    A place whose earliest or latest time holds differing scores is left out.
    """
    scored = feed.select("place_key", "scraped_at", plain_decimal("totalScore").alias("_s")) \
        .where(F.col("_s").isNotNull())
    per_time = scored.groupBy("place_key", "scraped_at").agg(
        F.count_distinct("_s").alias("_k"), F.min("_s").alias("_s"))
    per_place = per_time.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("_times"),
        F.min_by(F.struct("_k", "_s", "scraped_at"), "scraped_at").alias("_first"),
        F.max_by(F.struct("_k", "_s", "scraped_at"), "scraped_at").alias("_last"))
    ok = (F.col("_times") >= 2) & (F.col("_first._k") == 1) & (F.col("_last._k") == 1)
    return per_place.where(ok).select(
        "place_key", F.col("_first._s").alias("first_score"), F.col("_last._s").alias("last_score"),
        (F.col("_last._s") - F.col("_first._s")).alias("delta"),
        F.col("_first.scraped_at").alias("first_at"), F.col("_last.scraped_at").alias("last_at"))


def rating_trend(reviews: DataFrame, months: int = 3) -> DataFrame:
    """Monthly review volume and mean rating per place, with rolling means to show direction.

    One row per place and UTC publication month holding at least one distinct
    review.  ``rolling_avg_rating`` is the mean rating of the rated reviews in
    this month and the ``months - 1`` months before it; ``prior_avg_rating`` is
    the same mean for the window ending ``months`` months earlier, and
    ``rating_change`` their difference, so a positive change marks a place whose
    reviewers rate it higher than a quarter ago.  Months without rated reviews
    give null means.  Reviews are reduced to place-month rows before the
    per-place window, so even the busiest place has one row per month.
    """
    month = F.trunc(utc_date("published_at"), "month")
    per = distinct_reviews(reviews).groupBy("place_key", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_rating_sum"))
    per = per.withColumn("_m", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("place_key").orderBy("_m")
    cur = w.rangeBetween(-(months - 1), 0)
    prior = w.rangeBetween(-(2 * months - 1), -months)

    def mean(frame):
        return F.try_divide(F.sum("_rating_sum").over(frame), F.sum("_rated").over(frame))

    out = per.select("place_key", "month", "reviews",
                     F.try_divide(F.col("_rating_sum"), F.col("_rated")).alias("avg_rating"),
                     F.sum("reviews").over(cur).alias("rolling_reviews"),
                     mean(cur).alias("rolling_avg_rating"), mean(prior).alias("prior_avg_rating"))
    return out.withColumn("rating_change", F.col("rolling_avg_rating") - F.col("prior_avg_rating"))


def price_level(price: Column) -> Column:
    """1 to 4 for '$' to '$$$$'; null and any other text are 2."""
    return F.coalesce(*[F.when(price == "$" * n, n) for n in range(1, 5)], F.lit(2))


def sentiment_price_features(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per place of the feed: its mean sentiment and confidence with their product and strength, and its price level with flags.

    A place without reviews counts as neutral (0.5, with confidence 0.6).  The price is that of the latest scrape; of several
    prices scraped at one time the highest text counts.
    """
    rollup = sentiment_rollup(lexicon_sentiment(reviews)).select("place_key", "avg_sentiment_score", "avg_sentiment_confidence")
    latest = feed.groupBy("place_key").agg(F.max(F.struct("scraped_at", "price"))["price"].alias("price"))
    score, confidence, level = F.col("sentiment_score"), F.col("sentiment_confidence"), F.col("price_level")
    return latest.join(rollup, "place_key", "left").select(
        "place_key", F.coalesce("avg_sentiment_score", F.lit(0.5)).alias("sentiment_score"),
        F.coalesce("avg_sentiment_confidence", F.lit(0.6)).alias("sentiment_confidence"), price_level(F.col("price")).alias("price_level")).select(
        "place_key", "sentiment_score", "sentiment_confidence", (score * confidence).alias("weighted_sentiment"),
        (2 * F.abs(score - 0.5)).alias("sentiment_strength"), "price_level", (level <= 1).cast("int").alias("is_budget"), (level >= 3).cast("int").alias("is_expensive"))
