"""A sentiment classifier for review texts, learned from the reviewers' own stars.

Texts become hashed word counts: runs of letters and digits are words, and in scripts without spaces every two
neighbouring characters are one, so all languages share one model.  A multinomial logistic regression tells
positive (4 or 5 stars), neutral (3) and negative (1 or 2) reviews apart.  Reading, hashing, fitting and scoring all run in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.scoring import key_hash_unit
from sitelens.functions.text import lexicon_label
from sitelens.operators.reviews import distinct_reviews

LABELS = ("Negative", "Neutral", "Positive")
_WORD = r"[\p{L}\p{M}\p{N}]+"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


def star_label(rating: Column) -> Column:
    """Positive for 4 and 5 stars, Neutral for 3, Negative for 1 and 2, else null."""
    return F.when(rating.isin(4, 5), "Positive").when(rating == 3, "Neutral").when(rating.isin(1, 2), "Negative")


def held_out(review_id: Column, share: float = 0.2, seed: int = 42) -> Column:
    """Whether a review is kept from training, by its id alone."""
    return key_hash_unit(seed, "review-split", review_id) < share


def text_tokens(text: Column) -> Column:
    """Lower-case words of a text, or pairs of characters where a script has no spaces; none for null."""
    def parts(word: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1))), lambda i: F.substring(word, i, F.lit(2)))
        return F.when(word.rlike(_UNSPACED), pairs).otherwise(F.array(word))

    return F.flatten(F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0), parts))


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Each review with 1 to 5 stars once: its label as ``actual``, and whether it is ``held_out``."""
    rated = reviews.select("review_id", "text", "lang", star_label(F.col("rating")).alias("actual")).where("actual IS NOT NULL")
    return distinct_reviews(rated).withColumn("held_out", held_out(F.col("review_id")))


def fit_review_classifier(rated: DataFrame, features: int = 1 << 16, regularization: float = 0.01) -> PipelineModel | None:
    """Fit on the reviews that aren't held out; None without any."""
    names = F.array(*[F.lit(label) for label in LABELS])
    label = (F.array_position(names, F.col("actual")) - 1).cast("double")
    rows = rated.where(~F.col("held_out")).select(
        text_tokens(F.col("text")).alias("tokens"),
        label.alias("label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": len(LABELS)}}))
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        LogisticRegression(family="multinomial", regParam=regularization, maxIter=50)]).fit(rows)


def with_model_sentiment(reviews: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``reviews`` with ``sentiment``, the most probable label, its probability as ``confidence`` and ``method``.

    Without a model the word lists decide.
    """
    if model is None:
        s = lexicon_label(F.col("text"))
        return reviews.withColumns({"sentiment": s["sentiment"], "confidence": s["confidence"], "method": F.lit("lexicon")})
    scored = model.transform(reviews.select(F.struct("*").alias("_review"), text_tokens(F.col("text")).alias("tokens")))
    names = F.array(*[F.lit(label) for label in LABELS])
    return scored.select(
        "_review.*", names[F.col("prediction").cast("int")].alias("sentiment"),
        F.array_max(vector_to_array("probability")).alias("confidence"), F.lit("model").alias("method"))


def held_out_predictions(rated: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Per held-out review: its label, the model's label and confidence, and what the word lists say."""
    scored = with_model_sentiment(rated.where("held_out"), model)
    return scored.select("review_id", "lang", "actual", F.col("sentiment").alias("predicted"), "confidence",
                         lexicon_label(F.col("text"))["sentiment"].alias("lexicon_label"))


def accuracy_by_language(predictions: DataFrame) -> DataFrame:
    """Reviews per language, and the shares that the model and the word lists label as the stars do."""
    def share(column: str) -> Column:
        return F.avg((F.col(column) == F.col("actual")).cast("double"))

    return predictions.groupBy("lang").agg(F.count(F.lit(1)).alias("reviews"), share("predicted").alias("model_accuracy"),
                                           share("lexicon_label").alias("lexicon_accuracy"))
