"""Score formulas shared by the feature, target and ranking operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column, lo: float, hi: float) -> Column:
    """Null-preserving clip (``greatest``/``least`` would turn a null into a bound)."""
    return F.when(col.isNull(), None).when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def score_band(score: Column) -> Column:
    """(0, 0.3] Low, (0.3, 0.6] Medium, (0.6, 1] High; anything else has no band."""
    return (
        F.when((score > 0) & (score <= 0.3), "Low")
        .when((score > 0.3) & (score <= 0.6), "Medium")
        .when((score > 0.6) & (score <= 1.0), "High")
    )


def performance_label(score: Column) -> Column:
    """Cluster performance label from its mean success score."""
    return (
        F.when(score > 0.7, "HIGH PERFORMING")
        .when(score > 0.5, "MODERATE PERFORMING")
        .otherwise("UNDERPERFORMING")
    )


def fit_label(r2: Column) -> Column:
    """Quality label of a regression model from its test R2."""
    return F.when(r2 > 0.7, "EXCELLENT").when(r2 > 0.5, "GOOD").when(r2 > 0.3, "FAIR").otherwise("POOR")


def confidence_score(label: Column, confidence: Column) -> Column:
    """Map a sentiment label and its confidence to one 0-to-1 score."""
    return (
        F.when(label == "Positive", F.least(F.lit(1.0), 0.8 + 0.4 * (confidence - 0.5)))
        .when(label == "Negative", F.greatest(F.lit(0.0), 0.2 - 0.4 * (confidence - 0.5)))
        .otherwise(F.lit(0.5))
    )


def key_hash_unit(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from a 32-bit hash of (salt, seed, key).

    It depends only on the key, so splits and noise survive repartitioning and
    reruns.  The hash is the first 8 hex digits of the MD5 of the text, so any
    SQL engine with md5 reproduces it.
    """
    text = F.concat_ws("\u0001", F.lit(salt), F.lit(str(seed)), *[F.coalesce(k.cast("string"), F.lit("\u0000")) for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + 0.5) / F.lit(4294967296.0)


def gaussian_noise(seed: int, sigma: float, *keys: Column) -> Column:
    """A N(0, sigma^2) draw per key by the Box-Muller transform of two hashed uniforms."""
    u1 = key_hash_unit(seed, "noise-u1", *keys)
    u2 = key_hash_unit(seed, "noise-u2", *keys)
    return F.lit(sigma) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
