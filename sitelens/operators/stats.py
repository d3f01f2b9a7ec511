"""Profiling aggregates: quantiles, summaries, histograms, box plots, correlations.

Exact quantiles come from a rank search in two passes.  Mergeable summaries of bounded size give two values that surely
enclose each wanted rank; then all values below are counted, and only the few between are sorted.  Both passes combine before the
shuffle, so no row is shuffled or numbered, however skewed the groups are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import ensure_checkpoint_dir

BROADCAST_GROUPS = 100_000


def _keys_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (),
                    accuracy: int = 10_000) -> DataFrame:
    """Quantiles with linear interpolation at position p*(n-1) of the sorted non-null values.

    Returns one row per group of ``by`` (null keys are a group) with ``n`` and one column per entry of ``probs``.  A summary is off by one in
    ``accuracy`` ranks at most and the search allows for twice that, so about four in ``accuracy`` values of a large group are sorted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [f"_g{i}" for i in range(len(by))]
    values = df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL").checkpoint()
    around = [min(1.0, max(0.0, p + d / accuracy)) for p in probs.values() for d in (-2, 2)]
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                       F.percentile_approx("_v", around, accuracy).alias("_near")).where("n > 0").checkpoint()
    whole = F.col("n") <= 10 * accuracy
    wanted = groups.select(*[F.col(k).alias(f"{k}w") for k in keys], F.inline(F.array(*[F.struct(
        F.lit(q).alias("_q"), (p * (F.col("n") - 1)).alias("_pos"), F.when(whole, F.col("_min")).otherwise(F.col("_near")[2 * i]).alias("_lo"),
        F.when(whole, F.col("_max")).otherwise(F.col("_near")[2 * i + 1]).alias("_hi")) for i, (q, p) in enumerate(probs.items())])))
    if groups.count() <= BROADCAST_GROUPS:
        wanted = F.broadcast(wanted)

    # Values below the band are one row with a null value, which sorts first.
    counts = (values.join(wanted, _keys_equal(keys, [f"{k}w" for k in keys]) & (F.col("_v") <= F.col("_hi")))
              .groupBy(*keys, "_q", "_pos", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    last = F.sum("_c").over(Window.partitionBy(*keys, "_q").orderBy("_v")) - 1
    low, high = (F.min(F.when(F.col("_last") >= edge("_pos"), F.col("_v"))) for edge in (F.floor, F.ceil))
    found = counts.withColumn("_last", last).groupBy(*keys, "_q", "_pos").agg(low.alias("_a"), high.alias("_b"))
    exact = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") + (F.col("_pos") - F.floor("_pos")) * (F.col("_b") - F.col("_a")))
    out = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == q, exact)).alias(q) for q in probs])
    sizes = groups.select(*[F.col(k).alias(f"{k}n") for k in keys], "n")
    return out.join(sizes, _keys_equal(keys, [f"{k}n" for k in keys])).select(*[F.col(k).alias(c) for k, c in zip(keys, by)], "n", *probs)


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of the non-null values."""
    v = F.col(value)
    moments = df.where(v.isNotNull()).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    q = exact_quantiles(df, value, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = moments.join(q, how="left")
    return out.select(F.col("count").cast("bigint"), "mean", "std", F.col("min").cast("double"), "q25", "q50",
                      "q75", F.col("max").cast("double"))


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; [lo, hi) except the last, which includes max.

    Empty bins are emitted with count 0; a constant column gives one bin.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    lo = vals.select(F.min("_v")).scalar()
    hi = vals.select(F.max("_v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    nbins = F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins))
    idx = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - lo) / width).cast("int"), F.lit(bins - 1)))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = vals.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") < nbins)
    edges = frame.select(
        "bin",
        F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("lo"),
        F.when(hi == lo, hi).when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("hi"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts, overall (group null) and per non-null group."""
    v = F.col(value).cast("double")
    rows = df.select(v.alias("_v"), (F.col(by) if by else F.lit(None)).cast("string").alias("_g")) \
        .where(F.col("_v").isNotNull())
    overall = rows.select(F.lit(None).cast("string").alias("group"), "_v")
    parts = overall
    if by:
        parts = overall.unionByName(rows.where(F.col("_g").isNotNull()).select(F.col("_g").alias("group"), "_v"))
    q = exact_quantiles(parts, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["group"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumnRenamed("group", "_qg").checkpoint()
    if q.count() <= BROADCAST_GROUPS:  # the overall group holds every row, so its key isn't shuffled
        q = F.broadcast(q)
    j = parts.join(q, F.col("group").eqNullSafe(F.col("_qg"))).select("group", "_v", "q1", "median", "q3", "iqr")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    return j.groupBy("group").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("outliers"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson r on pairwise-complete rows; null for fewer than 2 rows or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    vx = F.var_samp(xs)
    vy = F.var_samp(ys)
    r = F.try_divide(F.covar_samp(xs, ys), F.sqrt(vx * vy))
    return F.when((F.count(xs) >= 2) & (vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered pair (x, y) with Pearson r, computed in a single aggregate."""
    cols = list(cols)
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            exprs.append(pearson(F.col(a), F.col(b)).alias(f"{i}_{cols.index(b)}"))
    wide = df.agg(*exprs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(key).alias("r")))
    return wide.select(F.inline(F.array(*pairs)))


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count plus min, max, mean and distinct count of each column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}"),
                 F.count_distinct(v).alias(f"nd{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                     F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
                     F.col(f"nd{i}").alias("distinct_values")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percent for each column that has nulls, largest first."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])))
    long = long.where(F.col("missing") > 0)
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name"))
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "missing",
                       (100.0 * F.col("missing") / F.col("_rows")).alias("missing_pct"))


def ranked_counts(df: DataFrame, col: str, count_name: str = "places") -> DataFrame:
    """Rows per non-null value, ranked by count descending, then value ascending."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(col))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), col, count_name)


def sorted_codes(df: DataFrame, col: str) -> DataFrame:
    """0-based codes of the distinct non-null values in byte order, with their row counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("places"))
    w = Window.orderBy(F.col(col).cast("binary"))
    return counts.select(col, (F.row_number().over(w) - 1).cast("int").alias("code"), "places")


def frequent_groups(df: DataFrame, col: str, min_count: int = 5) -> DataFrame:
    """Rows whose non-null group has at least ``min_count`` rows; all rows if no group qualifies."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.where(F.col("_n") >= min_count).select(col)
    none_qualify = frequent.select(F.count(F.lit(1))).scalar() == 0
    kept = df.join(frequent, col, "left_semi")
    return df.where(none_qualify).unionByName(kept.where(~none_qualify))
