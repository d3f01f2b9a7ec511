"""Keyword sentiment over names and review text.

Words count as lower-case substrings and each distinct word counts once, so
'bar' matches 'barber' and 'whatever' contains 'hate'.  The word lists are
parameters; the defaults below are the project's fixed lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review lexicon: positive and negative words, as published with the project.
REVIEW_POSITIVE = ("good", "great", "excellent", "amazing", "love", "best", "awesome", "fantastic",
                   "wonderful", "perfect", "delicious", "outstanding")
REVIEW_NEGATIVE = ("bad", "terrible", "awful", "hate", "worst", "horrible", "disgusting",
                   "disappointing", "poor", "rude", "slow", "expensive")

# Name lexicon for licence names and types: upmarket words and budget words.
NAME_POSITIVE = ("premium", "fine", "gourmet", "fresh", "best", "quality", "organic")
NAME_NEGATIVE = ("fast", "quick", "cheap", "budget")

# Keywords that mark a food business in the licence register.
FOOD_KEYWORDS = ("restaurant", "cafe", "bakery", "food", "coffee", "bar", "pub", "deli", "bistro")


def count_words(lowered: Column, words: Sequence[str]) -> Column:
    """How many of ``words`` occur in ``lowered`` as substrings (each at most once)."""
    total = F.lit(0)
    for w in words:
        total = total + F.when(F.instr(lowered, w) > 0, 1).otherwise(0)
    return total


def lexicon_label(text: Column, positive: Sequence[str] = REVIEW_POSITIVE,
                  negative: Sequence[str] = REVIEW_NEGATIVE) -> Column:
    """A struct (sentiment, score, confidence) from the review lexicon; null text counts as ''."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    p = count_words(lowered, positive)
    n = count_words(lowered, negative)
    label = F.when(p > n, "Positive").when(n > p, "Negative").otherwise("Neutral")
    score = F.when(p > n, 0.7).when(n > p, 0.3).otherwise(0.5)
    return F.struct(label.alias("sentiment"), score.alias("score"), F.lit(0.6).alias("confidence"))


def name_sentiment(text: Column, positive: Sequence[str] = NAME_POSITIVE,
                   negative: Sequence[str] = NAME_NEGATIVE) -> Column:
    """A struct (label, score, confidence) from the name lexicon; score clipped to [0.1, 0.9]."""
    lowered = F.lower(text)
    p = count_words(lowered, positive)
    n = count_words(lowered, negative)
    label = F.when(p > n, "Positive").when(n > p, "Negative").otherwise("Neutral")
    raw = F.when(p > n, 0.65 + 0.05 * p).when(n > p, 0.35 - 0.05 * n).otherwise(F.lit(0.5))
    score = F.least(F.lit(0.9), F.greatest(F.lit(0.1), raw))
    conf = F.when(p > n, 0.7).when(n > p, 0.65).otherwise(F.lit(0.6))
    return F.struct(label.alias("label"), score.alias("score"), conf.alias("confidence"))


def contains_any(col: Column, keywords: Sequence[str]) -> Column:
    """Case-insensitive substring match of any keyword; a null value never matches."""
    lowered = F.lower(col)
    cond = F.lit(False)
    for w in keywords:
        cond = cond | F.coalesce(F.instr(lowered, w.lower()) > 0, F.lit(False))
    return cond
