import pytest

from sitelens.plans import reviews as P
from tests.oracle import assert_same, duck

CASES = [
    (P.run_lexicon_sentiment, P.LEXICON_LABELS_SQL),
    (P.run_sentiment_confidence_score, P.CONFIDENCE_SCORES_SQL),
    (P.run_review_sentiment_features, P.SENTIMENT_ROLLUP_SQL),
    (P.run_listing_sentiment_join, P.LISTING_SENTIMENT_SQL),
    (P.run_category_review_ratings, P.CATEGORY_RATINGS_SQL),
    (P.run_late_review_report, P.LATE_REVIEWS_SQL),
    (P.run_top_reviewed_places, P.TOP_REVIEWED_SQL),
    (P.run_review_language_mix, P.LANGUAGE_MIX_SQL),
    (P.run_missing_values_report, P.FEED_MISSING_VALUES_SQL),
    (P.run_listing_rating_drift, P.RATING_DRIFT_SQL),
    (P.run_review_rating_trend, P.RATING_TREND_SQL),
    (P.run_sentiment_price_features, P.SENTIMENT_PRICE_SQL),
    (P.run_resolve_category, P.LISTING_CATEGORIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duck(base), sql)


def test_approx_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/odd"
    got = {r["place_key"]: r for r in P.run_approx_rating_quantiles(spark, base).collect()}
    con = duck(base)
    rows = con.sql("SELECT place_key, list(CAST(rating AS DOUBLE) ORDER BY rating) FROM review_texts "
                   "WHERE rating IS NOT NULL GROUP BY 1 HAVING count(*) >= 100").fetchall()
    assert set(got) == {k for k, _ in rows}
    for key, vals in rows:
        n = len(vals)
        assert got[key]["reviews"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_places_close_to_exact(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {(r["lang"], r["month"]): r for r in P.run_approx_reviewed_places(spark, base).collect()}
    exact = duck(base).sql(
        "SELECT lang, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE), count(*), "
        "count(DISTINCT place_key) FROM review_texts GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    within = 0
    for lang, month, n, places in exact:
        g = got[(lang, month)]
        assert g["reviews"] == n
        within += abs(g["places"] - places) <= 0.05 * places
    assert within >= 0.95 * len(exact)


def test_rating_trend_windows(spark):
    from datetime import datetime

    from sitelens.operators.reviews import rating_trend

    def ts(y, m):
        return datetime(y, m, 10, 12)

    rows = [(1, "a", 5, ts(2023, 1)), (1, "a", 5, ts(2023, 1)), (2, "a", 3, ts(2023, 1)),
            (3, "a", None, ts(2023, 2)), (4, "a", 4, ts(2023, 4)), (5, "a", 2, ts(2023, 5)),
            (6, "b", 2, ts(2022, 12)), (7, "b", 4, ts(2023, 1))]
    df = spark.createDataFrame(rows, "review_id BIGINT, place_key STRING, rating INT, published_at TIMESTAMP")
    got = {(r["place_key"], r["month"].isoformat()): (r["reviews"], r["avg_rating"], r["rolling_reviews"],
                                                       r["rolling_avg_rating"], r["prior_avg_rating"],
                                                       r["rating_change"])
           for r in rating_trend(df).collect()}
    assert got == {
        ("a", "2023-01-01"): (2, 4.0, 2, 4.0, None, None),
        ("a", "2023-02-01"): (1, None, 3, 4.0, None, None),
        ("a", "2023-04-01"): (1, 4.0, 2, 4.0, 4.0, 0.0),
        ("a", "2023-05-01"): (1, 2.0, 2, 3.0, 4.0, -1.0),
        ("b", "2022-12-01"): (1, 2.0, 1, 2.0, None, None),
        ("b", "2023-01-01"): (1, 4.0, 2, 3.0, None, None),
    }
