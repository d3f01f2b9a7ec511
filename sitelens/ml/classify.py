"""Classify review text with a caller's sentiment model, falling back to the word lists.

The model runs inside ``mapInPandas``: it is loaded once per task and applied
to Arrow batches of texts, so Python cost is per batch, not per row.  Without a
model, or when a batch fails, the lexicon labels apply (computed in pandas with
the same rule as the JVM lexicon expression).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import REVIEW_NEGATIVE, REVIEW_POSITIVE, lexicon_label

OUTPUT_SCHEMA = "review_id BIGINT, place_key STRING, sentiment STRING, confidence DOUBLE, method STRING"


def lexicon_frame(texts: pd.Series) -> tuple[pd.Series, pd.Series]:
    low = texts.fillna("").str.lower()
    p = sum(low.str.contains(w, regex=False).astype(int) for w in REVIEW_POSITIVE)
    n = sum(low.str.contains(w, regex=False).astype(int) for w in REVIEW_NEGATIVE)
    label = np.where(p > n, "Positive", np.where(n > p, "Negative", "Neutral"))
    return pd.Series(label, index=texts.index), pd.Series(0.6, index=texts.index)


def classify_texts(reviews: DataFrame, loader: Callable[[], Callable[[list[str]], np.ndarray]] | None,
                   labels: Sequence[str], text: str = "text", batch_size: int = 16) -> DataFrame:
    """Label each review with the most probable class of ``loader()``'s model.

    ``loader`` returns a function from a list of texts to a matrix of class
    probabilities whose columns follow ``labels``.  It runs once per task.
    """
    if loader is None:
        s = lexicon_label(F.col(text))
        return reviews.select("review_id", "place_key", s["sentiment"].alias("sentiment"),
                              s["confidence"].alias("confidence"), F.lit("lexicon").alias("method"))
    label_list = list(labels)

    def run(batches):
        try:
            model = loader()
        except Exception:
            model = None
        for pdf in batches:
            texts = pdf[text].fillna("")
            sent, conf = lexicon_frame(pdf[text])
            method = pd.Series("lexicon", index=pdf.index)
            if model is not None:
                for s in range(0, len(pdf), batch_size):
                    idx = pdf.index[s:s + batch_size]
                    try:
                        probs = np.asarray(model(list(texts.loc[idx])), dtype=float)
                        sent.loc[idx] = [label_list[i] for i in probs.argmax(axis=1)]
                        conf.loc[idx] = probs.max(axis=1)
                        method.loc[idx] = "model"
                    except Exception:
                        pass
            yield pd.DataFrame({"review_id": pdf["review_id"], "place_key": pdf["place_key"],
                                "sentiment": sent, "confidence": conf.astype(float), "method": method})

    return reviews.select("review_id", "place_key", text).mapInPandas(run, OUTPUT_SCHEMA)
