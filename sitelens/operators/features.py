"""Feature engineering over the scored place table.

Global statistics (means, extremes, medians) are scalar subqueries or one
small aggregate, never a window over the whole table, so no single task sees
every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import DOWNTOWN, degree_distance
from sitelens.functions.scoring import clip, gaussian_noise, key_hash_unit
from sitelens.operators.stats import exact_quantiles

BASE_NUMERIC = ["latitude", "longitude", "stars", "review_count", "price_level", "competitor_count",
                "similar_cuisine_count"]
CLUSTER_FEATURES = ["latitude", "longitude", "stars", "review_count", "competitor_count", "similar_cuisine_count"]
ENGINEERED = ["distance_from_downtown", "lat_lon_interaction", "competition_ratio", "market_saturation",
              "rating_popularity", "review_per_star", "log_review_count", "log_competitor_count",
              "log_similar_cuisine_count", "stars_squared", "review_count_squared"]
MODEL_FEATURES = CLUSTER_FEATURES + ENGINEERED
KEY = ["business_name", "address"]


def column_medians(df: DataFrame, cols: Sequence[str], finite_only: bool = False) -> dict[str, float | None]:
    """Exact medians (mean of the middle two for even counts) of several columns in one pass.

    The columns are unpivoted into (column, value) rows and the distributed
    quantile operator groups by column name; only one number per column
    reaches the driver.
    """
    cols = list(cols)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x")) for c in cols])))
    if finite_only:
        long = long.where(~F.isnan("_x") & (F.abs("_x") != float("inf")))
    got = {r["_c"]: r["median"] for r in exact_quantiles(long, "_x", {"median": 0.5}, by=["_c"]).collect()}
    return {c: got.get(c) for c in cols}


def impute_medians(df: DataFrame, medians: dict[str, float | None], infinite_as_null: bool = False) -> DataFrame:
    """Replace nulls (and optionally infinities) by the given medians, keeping each column's type."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in medians and medians[c] is not None:
            v = F.col(c)
            if infinite_as_null and types[c] in ("double", "float"):
                v = F.when(F.isnan(v) | (F.abs(v) == float("inf")), None).otherwise(v)
            filled = F.coalesce(v, F.lit(medians[c]))
            if types[c] in ("bigint", "int", "smallint"):
                filled = F.coalesce(v, F.lit(round(medians[c]))).cast(types[c])
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def with_model_features(df: DataFrame, anchor: tuple[float, float] = DOWNTOWN) -> DataFrame:
    """The eleven engineered features; a null input gives a null feature."""
    lat, lon = F.col("latitude"), F.col("longitude")
    s = F.col("stars").cast("double")
    r = F.col("review_count").cast("double")
    c = F.col("competitor_count").cast("double")
    m = F.col("similar_cuisine_count").cast("double")
    return df.withColumns({
        "distance_from_downtown": 111.0 * degree_distance(lat, lon, anchor),
        "lat_lon_interaction": lat * lon,
        "competition_ratio": F.try_divide(m, c + 1.0),
        "market_saturation": c * m,
        "rating_popularity": s * F.log1p(r),
        "review_per_star": F.try_divide(r, s + 0.1),
        "log_review_count": F.log1p(r),
        "log_competitor_count": F.log1p(c),
        "log_similar_cuisine_count": F.log1p(m),
        "stars_squared": s * s,
        "review_count_squared": r * r,
    })


def with_composite_target(df: DataFrame, anchor: tuple[float, float] = DOWNTOWN, out: str = "target") -> DataFrame:
    """0.4 rating + 0.3 volume + 0.2 centrality + 0.1 low competition; absent inputs add 0."""
    cols = set(df.columns)
    total: Column = F.lit(0.0)
    base = df
    if "stars" in cols:
        total = total + 0.4 * clip((F.col("stars") - 1.0) / 4.0, 0.0, 1.0)
    if "review_count" in cols:
        base = base.withColumn("_lv", F.log1p(F.col("review_count").cast("double")))
        lo = base.select(F.min("_lv")).scalar()
        hi = base.select(F.max("_lv")).scalar()
        total = total + 0.3 * (F.col("_lv") - lo) / (hi - lo + 1e-8)
    if "latitude" in cols and "longitude" in cols:
        base = base.withColumn("_d", degree_distance(F.col("latitude"), F.col("longitude"), anchor))
        dmax = base.select(F.max("_d")).scalar()
        total = total + 0.2 * (1.0 - F.try_divide(F.col("_d"), dmax))
    if "competitor_count" in cols:
        cmax = base.select(F.max("competitor_count")).scalar()
        total = total + 0.1 * (1.0 - F.col("competitor_count") / (cmax + 1.0))
    return base.withColumn(out, total).drop("_lv", "_d")


def with_training_label(df: DataFrame, target: str = "target", seed: int = 42, sigma: float = 0.05,
                        key: Sequence[str] = KEY, out: str = "label") -> DataFrame:
    """Target plus reproducible N(0, sigma^2) noise drawn from a hash of the key, clipped to [0, 1]."""
    noise = gaussian_noise(seed, sigma, *[F.col(k) for k in key])
    return df.withColumn(out, clip(F.col(target) + noise, 0.0, 1.0))


def with_test_flag(df: DataFrame, test_share: float = 0.2, seed: int = 42, key: Sequence[str] = KEY,
                   out: str = "is_test") -> DataFrame:
    """Assign rows to the test split by a hash of the key, so the split survives repartitioning."""
    return df.withColumn(out, key_hash_unit(seed, "split", *[F.col(k) for k in key]) < test_share)


def with_folds(df: DataFrame, k: int, seed: int = 42, key: Sequence[str] = KEY, out: str = "fold") -> DataFrame:
    """A fold number 0..k-1 from a hash of the key."""
    u = key_hash_unit(seed, f"fold{k}", *[F.col(c) for c in key])
    return df.withColumn(out, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population std over all rows; a constant column gives 0; nulls stay null."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)])
    out = {}
    for i, c in enumerate(cols):
        m = stats.select(f"m{i}").scalar()
        sd = stats.select(f"s{i}").scalar()
        out[f"{prefix}{c}"] = F.when(F.col(c).isNull(), None).when(sd == 0, F.lit(0.0)) \
            .otherwise((F.col(c) - m) / sd)
    return df.withColumns(out)


def feature_variation(df: DataFrame, cols: Sequence[str], engineered: Sequence[str]) -> DataFrame:
    """Distinct count and sample variance per column, and whether it should be dropped."""
    wide = df.agg(*[F.count_distinct(F.col(c).cast("double")).alias(f"d{i}") for i, c in enumerate(cols)],
                  *[F.var_samp(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)],
                  *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                  *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)],
                  *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    eng = set(engineered)
    rows = []
    for i, c in enumerate(cols):
        # An exact zero variance shows as min == max over two or more values.
        zero_var = (F.col(f"n{i}") > 1) & (F.col(f"lo{i}") == F.col(f"hi{i}"))
        dropped = (F.col(f"d{i}") <= 1) | (F.lit(c in eng) & zero_var)
        variance = F.when(zero_var, F.lit(0.0)).otherwise(F.col(f"v{i}"))
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"d{i}").alias("distinct_values"),
                             variance.alias("variance"), F.coalesce(dropped, F.lit(False)).alias("dropped")))
    return wide.select(F.inline(F.array(*rows)))
