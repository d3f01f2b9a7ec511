"""Review jobs: lexicon labels, the trained classifier, per-place rollups, delays, language mix, top places and the score backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import REVIEW_NEGATIVE, REVIEW_POSITIVE
from sitelens.ml import review_classifier as RC
from sitelens.ml.classify import classify_texts
from sitelens.operators import reviews as R
from sitelens.operators import stats
from sitelens.operators.backtest import score_backtest
from sitelens.operators.listings import resolve_category
from sitelens.plans.catalog import published
from sitelens.session import run_folder
from sitelens.sources.tables import materialize, read_table


def _reviews(spark, base):
    return read_table(spark, base, "review_texts")


def _feed(spark, base):
    return read_table(spark, base, "review_feed")


def run_lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return R.lexicon_sentiment(_reviews(spark, base)).select("review_id", "place_key", "sentiment", "score",
                                                             "confidence")


def run_sentiment_confidence_score(spark: SparkSession, base: str) -> DataFrame:
    return R.with_confidence_score(R.lexicon_sentiment(_reviews(spark, base))).select(
        "review_id", "sentiment", "confidence", "confidence_score")


def run_review_sentiment_features(spark: SparkSession, base: str) -> DataFrame:
    return R.sentiment_rollup(R.lexicon_sentiment(_reviews(spark, base)))


def run_listing_sentiment_join(spark: SparkSession, base: str) -> DataFrame:
    return R.listing_sentiment(_feed(spark, base), _reviews(spark, base))


def run_category_review_ratings(spark: SparkSession, base: str) -> DataFrame:
    return R.category_review_ratings(_feed(spark, base), _reviews(spark, base))


def run_approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_rating_quantiles(_reviews(spark, base))


def run_approx_reviewed_places(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_reviewed_places(_reviews(spark, base))


def run_late_review_report(spark: SparkSession, base: str) -> DataFrame:
    return R.late_review_report(_reviews(spark, base))


def run_top_reviewed_places(spark: SparkSession, base: str) -> DataFrame:
    return R.top_reviewed_places(_feed(spark, base), _reviews(spark, base))


def run_review_language_mix(spark: SparkSession, base: str) -> DataFrame:
    return R.review_language_mix(_reviews(spark, base))


def run_missing_values_report(spark: SparkSession, base: str) -> DataFrame:
    return stats.missing_values(_feed(spark, base))


def run_listing_rating_drift(spark: SparkSession, base: str) -> DataFrame:
    return R.listing_rating_drift(_feed(spark, base))


def run_review_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per place and month: reviews, mean rating, and three-month rolling means with their change."""
    return R.rating_trend(_reviews(spark, base))


def train_review_classifier(spark: SparkSession, base: str) -> Row:
    """Train the review classifier once per session and input; returns its ``folder`` and whether it was ``fitted``.

    The folder holds the ``model`` (absent when no review is rated), ``held_out`` with its predictions for the reviews
    kept from training, and ``accuracy`` per language beside that of the word lists.
    """
    def build() -> DataFrame:
        folder = run_folder(spark, "review_classifier")
        rated = materialize(RC.rated_reviews(_reviews(spark, base)), f"{folder}/rated")
        model = RC.fit_review_classifier(rated)
        if model:
            model.write().save(f"{folder}/model")
        found = materialize(RC.held_out_predictions(rated, model), f"{folder}/held_out")
        RC.accuracy_by_language(found).coalesce(1).write.json(f"{folder}/accuracy")
        return spark.createDataFrame([(folder, model is not None)], "folder STRING, fitted BOOLEAN")

    return published(spark, "trained_review_classifier", base, ("review_texts",), build).first()


def run_train_review_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The classifier's label for every held-out review beside the stars' and the word lists' ones."""
    folder = train_review_classifier(spark, base)["folder"]
    return spark.read.parquet(f"{folder}/held_out").drop("lang")


def run_classify_review_text(spark: SparkSession, base: str, loader=None,
                             labels=("Negative", "Neutral", "Positive")) -> DataFrame:
    """Label all review texts with the trained classifier, or with the caller's own model if ``loader`` gives one."""
    if loader is not None:
        return classify_texts(_reviews(spark, base), loader, labels)
    trained = train_review_classifier(spark, base)
    model = PipelineModel.load(f"{trained['folder']}/model") if trained["fitted"] else None
    return RC.with_model_sentiment(_reviews(spark, base).select("review_id", "place_key", "text"), model).drop("text")


def run_sentiment_price_features(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment and price features of every listed place."""
    return R.sentiment_price_features(_feed(spark, base), _reviews(spark, base))


def run_resolve_category(spark: SparkSession, base: str) -> DataFrame:
    """The category of every scraped listing, from the first category column that the feed has."""
    return resolve_category(_feed(spark, base)).select("place_key", "scraped_at", "category")


def run_success_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Success scores at the starts of 2023 and 2024 against the reviews of the years that followed."""
    return score_backtest(_feed(spark, base), _reviews(spark, base), (dt.date(2023, 1, 1), dt.date(2024, 1, 1)))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables.

def _words(text: str, words) -> str:
    return " + ".join(f"CASE WHEN contains({text}, '{w}') THEN 1 ELSE 0 END" for w in words)


_LOW = "lower(coalesce(text, ''))"

LEXICON_LABELS_SQL = f"""
WITH c AS (SELECT *, ({_words(_LOW, REVIEW_POSITIVE)}) AS p, ({_words(_LOW, REVIEW_NEGATIVE)}) AS n FROM review_texts)
SELECT review_id, place_key,
       CASE WHEN p > n THEN 'Positive' WHEN n > p THEN 'Negative' ELSE 'Neutral' END AS sentiment,
       CASE WHEN p > n THEN 0.7 WHEN n > p THEN 0.3 ELSE 0.5 END AS score, 0.6 AS confidence
FROM c
"""

CONFIDENCE_SCORES_SQL = f"""
SELECT review_id, sentiment, confidence,
       CASE WHEN sentiment = 'Positive' THEN least(1.0, 0.8 + 0.4 * (confidence - 0.5))
            WHEN sentiment = 'Negative' THEN greatest(0.0, 0.2 - 0.4 * (confidence - 0.5))
            ELSE 0.5 END AS confidence_score
FROM ({LEXICON_LABELS_SQL})
"""

SENTIMENT_ROLLUP_SQL = f"""
WITH l AS ({LEXICON_LABELS_SQL}),
a AS (SELECT place_key, avg(score) AS avg_sentiment_score,
             CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(score) END AS sentiment_score_std,
             count(*) AS sentiment_review_count, avg(confidence) AS avg_sentiment_confidence,
             count(*) FILTER (WHERE sentiment = 'Positive') AS positive_count,
             count(*) FILTER (WHERE sentiment = 'Negative') AS negative_count,
             count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral_count
      FROM l GROUP BY place_key)
SELECT *, round(100.0 * positive_count / sentiment_review_count, 2) AS positive_pct,
          round(100.0 * negative_count / sentiment_review_count, 2) AS negative_pct,
          round(100.0 * neutral_count / sentiment_review_count, 2) AS neutral_pct
FROM a
"""

LATEST_LISTING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY place_key ORDER BY scraped_at DESC, title NULLS FIRST,
         totalScore NULLS FIRST, reviewsCount NULLS FIRST, categoryName NULLS FIRST, street NULLS FIRST,
         city NULLS FIRST) AS rn
  FROM review_feed) WHERE rn = 1
"""

LISTING_SENTIMENT_SQL = f"""
SELECT f.place_key, f.title,
       coalesce(s.avg_sentiment_score, 0.0) AS avg_sentiment_score,
       coalesce(s.sentiment_score_std, 0.0) AS sentiment_score_std,
       coalesce(s.sentiment_review_count, 0) AS sentiment_review_count,
       coalesce(s.avg_sentiment_confidence, 0.0) AS avg_sentiment_confidence,
       coalesce(s.positive_pct, 0.0) AS positive_pct, coalesce(s.negative_pct, 0.0) AS negative_pct,
       coalesce(s.neutral_pct, 0.0) AS neutral_pct
FROM ({LATEST_LISTING_SQL}) f LEFT JOIN ({SENTIMENT_ROLLUP_SQL}) s USING (place_key)
"""

DISTINCT_REVIEWS_SQL = "SELECT DISTINCT ON (review_id) * FROM review_texts"

CATEGORY_RATINGS_SQL = f"""
SELECT f.categoryName AS category, count(DISTINCT r.place_key) AS places, count(*) AS reviews,
       avg(r.rating) AS avg_rating
FROM ({DISTINCT_REVIEWS_SQL}) r JOIN ({LATEST_LISTING_SQL}) f USING (place_key)
GROUP BY f.categoryName
"""

LATE_REVIEWS_SQL = f"""
WITH d AS (SELECT lang, (epoch_us(fetched_at) - epoch_us(published_at)) / 86400000000.0 AS dd
           FROM ({DISTINCT_REVIEWS_SQL}))
SELECT lang, count(*) AS reviews, count(*) FILTER (WHERE dd > 7) AS late_reviews,
       count(*) FILTER (WHERE dd > 7) / count(*) AS late_share, max(dd) AS max_delay_days
FROM d GROUP BY lang
"""

TOP_REVIEWED_SQL = f"""
WITH p AS (SELECT place_key, count(*) AS reviews, avg(rating) AS avg_rating FROM ({DISTINCT_REVIEWS_SQL})
           GROUP BY place_key ORDER BY reviews DESC, place_key LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, place_key) AS INTEGER) AS rank, p.place_key, reviews,
       f.title, avg_rating
FROM p LEFT JOIN ({LATEST_LISTING_SQL}) f USING (place_key)
"""

LANGUAGE_MIX_SQL = f"""
SELECT place_key, lang, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY place_key) AS share
FROM ({DISTINCT_REVIEWS_SQL}) GROUP BY place_key, lang
"""

FEED_MISSING_VALUES_SQL = """
WITH n AS (UNPIVOT (SELECT count(*) AS rows_,
    count(*) - count(place_key) AS place_key, count(*) - count(title) AS title,
    count(*) - count(totalScore) AS totalScore, count(*) - count(reviewsCount) AS reviewsCount,
    count(*) - count(categoryName) AS categoryName, count(*) - count(categories) AS categories,
    count(*) - count(street) AS street, count(*) - count(city) AS city, count(*) - count(price) AS price,
    count(*) - count(scraped_at) AS scraped_at FROM review_feed)
  ON place_key, title, totalScore, reviewsCount, categoryName, categories, street, city, price, scraped_at
  INTO NAME column_name VALUE missing)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank, column_name, missing,
       100.0 * missing / rows_ AS missing_pct
FROM n WHERE missing > 0
"""

RATING_DRIFT_SQL = r"""
WITH s AS (SELECT place_key, scraped_at, CAST(totalScore AS DOUBLE) AS sc FROM review_feed
           WHERE regexp_matches(totalScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')),
t AS (SELECT place_key, scraped_at, count(DISTINCT sc) AS k, min(sc) AS sc FROM s GROUP BY ALL),
p AS (SELECT place_key, count(*) AS times, arg_min(k, scraped_at) AS fk, arg_min(sc, scraped_at) AS fs,
             min(scraped_at) AS fa, arg_max(k, scraped_at) AS lk, arg_max(sc, scraped_at) AS ls,
             max(scraped_at) AS la FROM t GROUP BY place_key)
SELECT place_key, fs AS first_score, ls AS last_score, ls - fs AS delta, fa AS first_at, la AS last_at
FROM p WHERE times >= 2 AND fk = 1 AND lk = 1
"""

RATING_TREND_SQL = f"""
WITH m AS (SELECT place_key, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  count(*) AS reviews, count(rating) AS rated, sum(rating) AS rating_sum
           FROM ({DISTINCT_REVIEWS_SQL}) GROUP BY ALL),
i AS (SELECT *, year(month) * 12 + month(month) AS mi FROM m),
w AS (SELECT *,
        sum(reviews) OVER (PARTITION BY place_key ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rr,
        sum(rating_sum) OVER (PARTITION BY place_key ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS cs,
        sum(rated) OVER (PARTITION BY place_key ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS cn,
        sum(rating_sum) OVER (PARTITION BY place_key ORDER BY mi RANGE BETWEEN 5 PRECEDING AND 3 PRECEDING) AS ps,
        sum(rated) OVER (PARTITION BY place_key ORDER BY mi RANGE BETWEEN 5 PRECEDING AND 3 PRECEDING) AS pn
      FROM i)
SELECT place_key, month, reviews, rating_sum / nullif(rated, 0) AS avg_rating, rr AS rolling_reviews,
       cs / nullif(cn, 0) AS rolling_avg_rating, ps / nullif(pn, 0) AS prior_avg_rating,
       cs / nullif(cn, 0) - ps / nullif(pn, 0) AS rating_change
FROM w
"""

SENTIMENT_PRICE_SQL = f"""
WITH p AS (SELECT place_key, first(price ORDER BY scraped_at DESC, price DESC NULLS LAST) AS price FROM review_feed GROUP BY 1),
s AS (SELECT place_key, coalesce(avg_sentiment_score, 0.5) AS sentiment_score, coalesce(avg_sentiment_confidence, 0.6) AS sentiment_confidence,
        CASE price WHEN '$' THEN 1 WHEN '$$$' THEN 3 WHEN '$$$$' THEN 4 ELSE 2 END AS price_level FROM p LEFT JOIN ({SENTIMENT_ROLLUP_SQL}) USING (place_key))
SELECT *, sentiment_score * sentiment_confidence AS weighted_sentiment, 2 * abs(sentiment_score - 0.5) AS sentiment_strength,
       CAST(price_level <= 1 AS INTEGER) AS is_budget, CAST(price_level >= 3 AS INTEGER) AS is_expensive FROM s
"""

LISTING_CATEGORIES_SQL = """
SELECT place_key, scraped_at, trim(split_part(categories, ',', 1)) AS category FROM review_feed WHERE trim(split_part(categories, ',', 1)) <> ''
"""

SCORE_BACKTEST_SQL = r"""
WITH days AS (SELECT unnest([DATE '2023-01-01', DATE '2024-01-01']) AS test_date),
parsed AS (SELECT place_key, scraped_at AT TIME ZONE 'UTC' AS at_,
    CASE WHEN regexp_matches(totalScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(totalScore AS DOUBLE) END AS stars,
    CASE WHEN regexp_matches(reviewsCount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trunc(CAST(reviewsCount AS DOUBLE)) AS BIGINT) END AS n
  FROM review_feed),
latest AS (SELECT DISTINCT ON (test_date, place_key) test_date, place_key, stars, n, ln(1 + greatest(n, 1)) AS lv
  FROM days JOIN parsed ON at_ < test_date WHERE stars > 0 AND stars <= 5 AND n >= 0
  ORDER BY test_date, place_key, at_ DESC, stars DESC, n DESC),
span AS (SELECT test_date, min(lv) AS lo, max(lv) AS hi FROM latest GROUP BY 1),
scored AS (SELECT test_date, place_key,
    0.4 * (stars - 1) / 4 + 0.4 * CASE WHEN hi = lo THEN 0.5 ELSE (lv - lo) / (hi - lo) END + 0.1 AS score FROM latest JOIN span USING (test_date)),
later AS (SELECT test_date, place_key, count(*) AS n, sum(rating) AS total, count(rating) AS rated
  FROM days JOIN (SELECT DISTINCT ON (review_id) * FROM review_texts) r
    ON published_at AT TIME ZONE 'UTC' >= test_date AND published_at AT TIME ZONE 'UTC' < test_date + INTERVAL 1 YEAR GROUP BY ALL)
SELECT test_date, CASE WHEN score <= 0.3 THEN 'Low' WHEN score <= 0.6 THEN 'Medium' ELSE 'High' END AS band, count(*) AS places,
       avg(score) AS avg_score, avg(coalesce(n, 0)) AS avg_later_reviews, sum(total) / nullif(sum(rated), 0) AS avg_later_rating
FROM scored LEFT JOIN later USING (test_date, place_key) GROUP BY 1, 2
"""
