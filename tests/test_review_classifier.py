"""The review classifier on made-up reviews and on the test tables, and the score backtest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitelens.ml import review_classifier as RC
from sitelens.plans import reviews as P


def test_tokens_of_any_script(spark):
    df = spark.createDataFrame([("Très BON, 10/10!",), ("很好吃 ok",), ("好",), (None,), (" ",)], "text STRING")
    assert [r[0] for r in df.select(RC.text_tokens(F.col("text"))).collect()] == [["très", "bon", "10", "10"], ["很好", "好吃", "ok"], ["好"], [], []]


def test_held_out_ratings_change_no_prediction(spark):
    # Made-up reviews; every tenth has the wrong stars.
    words = {5: "lovely soup", 3: "plain soup", 1: "COLD soup"}
    rows = [(i, words[s] + f" {i % 7}", "en", 6 - s if i % 10 == 0 else s) for i in range(600) for s in [(1, 3, 5)[i % 3]]]
    rows += [(1000, None, None, 5), (1001, "no stars", "en", None), (1002, "six", "en", 6)] + rows[:50]
    df = spark.createDataFrame(rows, "review_id BIGINT, text STRING, lang STRING, rating INT")
    other = df.withColumn("rating", F.when(RC.held_out(F.col("review_id")), 1).otherwise(F.col("rating")))
    got = []
    for reviews in (df, other):
        rated = RC.rated_reviews(reviews)
        got.append({r.review_id: r for r in RC.held_out_predictions(rated, RC.fit_review_classifier(rated)).collect()})
    assert len(got[0]) > 80 and not {1001, 1002} & set(got[0])
    for i, r in got[0].items():
        assert r.predicted == got[1][i].predicted and abs(r.confidence - got[1][i].confidence) < 1e-9
        assert i >= 1000 or r.predicted == ("Negative", "Neutral", "Positive")[i % 3]


def test_one_label_or_none_to_learn(spark):
    df = spark.createDataFrame([(i, "good", "en", 5) for i in range(50)], "review_id BIGINT, text STRING, lang STRING, rating INT")
    rated = RC.rated_reviews(df)
    assert {r.predicted for r in RC.held_out_predictions(rated, RC.fit_review_classifier(rated)).collect()} == {"Positive"}
    assert RC.fit_review_classifier(rated.limit(0)) is None
    assert RC.with_model_sentiment(df, None).first().method == "lexicon"


def test_classifier_beats_the_word_lists_and_is_saved(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = P.run_train_review_classifier(spark, base)
    assert found.columns == ["review_id", "actual", "predicted", "confidence", "lexicon_label"]
    row = found.agg(F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("model"),
                    F.avg((F.col("lexicon_label") == F.col("actual")).cast("int")).alias("lexicon")).first()
    rated = spark.read.parquet(f"{base}/review_texts.parquet").where("rating BETWEEN 1 AND 5").select("review_id").distinct().count()
    assert 0.18 < row.n / rated < 0.22 and row.model > row.lexicon
    labelled = P.run_classify_review_text(spark, base)
    same = found.join(labelled.distinct(), "review_id").agg(F.count("*").alias("n"), F.count_if(F.expr("predicted = sentiment AND method = 'model'")).alias("same")).first()
    assert same.n == same.same == row.n
    accuracy = spark.read.json(f"{P.train_review_classifier(spark, base)['folder']}/accuracy")
    assert accuracy.agg(F.sum("reviews")).first()[0] == row.n and accuracy.count() == 6


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_backtest_matches_sql(spark, data_root, scale):
    from tests.oracle import assert_same, duck
    assert_same(P.run_success_backtest(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), P.SCORE_BACKTEST_SQL)
