import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.ml.classify import classify_texts


def test_classifier_uses_model_and_falls_back(spark):
    # Made-up reviews for the test.
    df = spark.createDataFrame([(1, "p", "great food"), (2, "p", "awful"), (3, "p", None)],
                               "review_id BIGINT, place_key STRING, text STRING")

    def loader():
        def model(texts):
            if any(t == "awful" for t in texts) and len(texts) == 1:
                raise RuntimeError("batch failed")
            return np.array([[0.1, 0.2, 0.7] if "great" in t else [0.6, 0.3, 0.1] for t in texts])
        return model

    got = {r["review_id"]: r for r in classify_texts(df, loader, ["Negative", "Neutral", "Positive"],
                                                     batch_size=1).collect()}
    assert got[1]["sentiment"] == "Positive" and abs(got[1]["confidence"] - 0.7) < 1e-12 and got[1]["method"] == "model"
    assert got[2]["sentiment"] == "Negative" and got[2]["method"] == "lexicon"
    assert got[3]["method"] == "model"
    lex = {r["review_id"]: r["sentiment"] for r in classify_texts(df, None, []).collect()}
    assert lex == {1: "Positive", 2: "Negative", 3: "Neutral"}
