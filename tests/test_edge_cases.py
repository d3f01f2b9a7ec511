"""Small made-up inputs with known answers, and properties checked against brute force."""

import math
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitelens.functions.parsing import full_address, plain_decimal
from sitelens.functions.scoring import confidence_score, score_band
from sitelens.functions.text import FOOD_KEYWORDS, contains_any, lexicon_label, name_sentiment
from sitelens.operators import features as FE
from sitelens.operators import listings as L
from sitelens.operators import reviews as R
from sitelens.operators import spatial, stats
from sitelens.plans import features as PF


def test_plain_decimal(spark):
    df = spark.createDataFrame([("4.5",), ("1,234",), ("NaN",), ("4d",), ("",), (None,), (".5",)], "s STRING")
    assert [r[0] for r in df.select(plain_decimal("s")).collect()] == [4.5, None, None, None, None, None, 0.5]


def test_keyword_filter(spark):
    df = spark.createDataFrame([("Barber",), ("CAFE",), ("Office",), (None,)], "t STRING")
    assert [r[0] for r in df.select(contains_any(F.col("t"), FOOD_KEYWORDS)).collect()] == [True, True, False, False]


def test_valid_ratings_and_full_address(spark):
    df = spark.createDataFrame([(0.0, 0), (0.5, 0), (5.0, 0), (5.1, 0)], "stars DOUBLE, review_count BIGINT")
    assert [r[0] for r in L.valid_ratings(df).collect()] == [0.5, 5.0]
    a = spark.createDataFrame([(None, "Vancouver"), ("1 Main St", "Vancouver")], "a STRING, c STRING")
    assert [r[0] for r in a.select(full_address("a", "c")).collect()] == [None, "1 Main St, Vancouver, BC"]


def test_invalid_first_row_hides_valid_later_one(spark):
    # Made-up feeds: the same place rated 0 in the review feed and 4 in the overview feed.
    rf = spark.createDataFrame([("p1", "Cafe A", "0", "10", "Cafe", "1 Main St", "Vancouver", None)],
                               "place_key STRING, title STRING, totalScore STRING, reviewsCount STRING, "
                               "categoryName STRING, street STRING, city STRING, scraped_at TIMESTAMP")
    ov = spark.createDataFrame([(1, "Cafe A", 4.0, 10, "Cafe", "1 Main St")],
                               "listing_id BIGINT, name STRING, rating DOUBLE, reviews BIGINT, main_category STRING, "
                               "address STRING")
    assert L.combine_listings(rf, ov).count() == 0


def test_success_score_golden_values(spark):
    rows = [(4.9, 5955), (4.6, 706), (4.5, 9250), (4.4, 8890), (3.0, 2), (3.0, 11009)]
    df = spark.createDataFrame(rows, "stars DOUBLE, review_count BIGINT")
    got = [r["success_score"] for r in L.with_success_score(df).collect()]
    for g, w in zip(got, [0.8600580503102361, 0.7262014467910586, 0.8415168897559581, 0.8295825631851234]):
        assert abs(g - w) < 1e-12
    flat = spark.createDataFrame([(4.0, 10)] * 3, "stars DOUBLE, review_count BIGINT")
    assert all(abs(r["success_score"] - 0.6) < 1e-12 for r in L.with_success_score(flat).collect())


def test_score_bands(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.6,), (1.0,), (1.2,)], "s DOUBLE")
    assert [r[0] for r in df.select(score_band(F.col("s"))).collect()] == [None, "Low", "Medium", "High", None]


def test_lexicons(spark):
    df = spark.createDataFrame([("good good bad",), ("whatever",), (None,), ("GREAT",)], "t STRING")
    assert [r[0]["sentiment"] for r in df.select(lexicon_label(F.col("t"))).collect()] == [
        "Neutral", "Negative", "Neutral", "Positive"]
    names = spark.createDataFrame([("Fresh Organic",), ("Breakfast",), ("Best Budget",)], "t STRING")
    got = [(r[0]["label"], round(r[0]["score"], 10)) for r in names.select(name_sentiment(F.col("t"))).collect()]
    assert got == [("Positive", 0.75), ("Negative", 0.3), ("Neutral", 0.5)]
    c = spark.createDataFrame([("Positive", 0.9), ("Negative", 0.9), ("Neutral", 0.9)], "l STRING, c DOUBLE")
    got = [round(r[0], 10) for r in c.select(confidence_score(F.col("l"), F.col("c"))).collect()]
    assert got == [0.96, 0.04, 0.5]


def test_rollup_shares_and_single_review_std(spark):
    df = spark.createDataFrame([("a", "Negative", 0.3, 0.6), ("a", "Neutral", 0.5, 0.6), ("a", "Positive", 0.7, 0.6),
                                ("a", "Positive", 0.7, 0.6), ("b", "Positive", 0.7, 0.6)],
                               "place_key STRING, sentiment STRING, score DOUBLE, confidence DOUBLE")
    got = {r["place_key"]: r for r in R.sentiment_rollup(df).collect()}
    assert (got["a"]["negative_pct"], got["a"]["neutral_pct"], got["a"]["positive_pct"]) == (25.0, 25.0, 50.0)
    assert got["b"]["sentiment_score_std"] == 0.0


def test_co_located_rows_count_each_other(spark):
    df = spark.createDataFrame([(1, 49.28, -123.12, "Cafe"), (2, 49.28, -123.12, "Cafe"), (3, 49.325, -123.12, "Cafe")],
                               "id INT, latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    got = sorted((r["id"], r["competitor_count"], r["similar_cuisine_count"])
                 for r in spatial.with_competitor_counts(df).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]


def _ecef(lat, lon):
    a, e2 = 6378137.0, 6.69437999014e-3
    phi, lam = np.radians(lat), np.radians(lon)
    n = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    return np.stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1 - e2) * np.sin(phi)], 1)


@pytest.mark.parametrize("centre", [(49.28, -123.12), (89.9995, 0.0), (0.0, 179.9995), (-45.0, -179.9999)])
def test_radius_counts_equal_brute_force(spark, centre):
    rng = np.random.default_rng(7)
    n = 300
    lat = np.clip(centre[0] + rng.normal(0, 0.004, n), -90, 90)
    lon = centre[1] + rng.normal(0, 0.004, n)
    lon = (lon + 180) % 360 - 180
    lat[:20] = lat[0]
    lon[:20] = lon[0]  # a stack of co-located points
    cats = rng.choice(["A", "B", None], n)
    rows = [(i, float(a), float(b), c) for i, (a, b, c) in enumerate(zip(lat, lon, cats))]
    df = spark.createDataFrame(rows, "id INT, latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    got = {r["id"]: (r["competitor_count"], r["similar_cuisine_count"])
           for r in spatial.with_competitor_counts(df).collect()}
    xyz = _ecef(lat, lon)
    d2 = ((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1)
    near = (d2 <= 500.0 ** 2) & ~np.eye(n, dtype=bool)
    same = np.array([[a is not None and a == b for b in cats] for a in cats])
    for i in range(n):
        assert got[i] == (int(near[i].sum()), int((near[i] & same[i]).sum()))


@pytest.mark.parametrize("leaf_points,max_level", [(1, 12), (4, 3), (1, 0), (10 ** 6, 12)])
def test_cube_levels_equal_brute_force(spark, leaf_points, max_level):
    """Every mix of refined cubes, early leaves and a capped finest level gives the exact counts."""
    rng = np.random.default_rng(11)
    n = 250
    lat = 49.28 + rng.normal(0, 0.003, n)
    lon = -123.12 + rng.normal(0, 0.003, n)
    lat[:15], lon[:15] = lat[0], lon[0]
    cats = rng.choice(["A", "B", None], n)
    rows = [(float(a), float(b), c) for a, b, c in zip(lat, lon, cats)]
    df = spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    got = {(r["_klat"], r["_klon"], r["_kcat"]): (r["_n_all"], r["_n_same"])
           for r in spatial.radius_counts(df, df, leaf_points=leaf_points, max_level=max_level).collect()}
    xyz = _ecef(lat, lon)
    near = ((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1) <= 500.0 ** 2
    same = np.array([[a is not None and a == b for b in cats] for a in cats])
    want = {(float(lat[i]), float(lon[i]), cats[i]): (int(near[i].sum()), int((near[i] & same[i]).sum()))
            for i in range(n)}
    assert got == want


def test_crowded_cube_is_dealt_to_tasks_without_losing_pairs(spark):
    """Some 600 made-up points in one district, at most about 50 in a task."""
    rng = np.random.default_rng(3)
    lat, lon = 49.28 + rng.normal(0, 0.004, 600), -123.12 + rng.normal(0, 0.004, 600)
    df = spark.createDataFrame([(float(a), float(b), "A") for a, b in zip(lat, lon)], "latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    got = {(r["_klat"], r["_klon"]): (r["_n_all"], r["_n_same"]) for r in spatial.radius_counts(df, df, task_points=50).collect()}
    xyz = _ecef(lat, lon)
    near = (((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1) <= 500.0 ** 2).sum(axis=1)
    assert got == {(float(a), float(b)): (int(n), int(n)) for a, b, n in zip(lat, lon, near)}


@pytest.mark.parametrize("leaf_points", [1, 10 ** 6])
def test_category_totals_equal_brute_force(spark, leaf_points):
    """Per-category counts and value sums around separate probe points match a direct scan."""
    rng = np.random.default_rng(5)
    n, m = 300, 40
    lat = 49.28 + rng.normal(0, 0.003, n)
    lon = -123.12 + rng.normal(0, 0.003, n)
    lat[:10], lon[:10] = lat[0], lon[0]
    cats = rng.choice(["A", "B", None], n)
    vals = [None if i % 7 == 0 else float(v) for i, v in enumerate(rng.uniform(0, 1, n))]
    places = spark.createDataFrame([(float(a), float(b), c, v) for a, b, c, v in zip(lat, lon, cats, vals)],
                                   "latitude DOUBLE, longitude DOUBLE, primary_category STRING, score DOUBLE")
    plat = 49.28 + rng.normal(0, 0.004, m)
    plon = -123.12 + rng.normal(0, 0.004, m)
    sites = spark.createDataFrame([(float(a), float(b)) for a, b in zip(plat, plon)],
                                  "latitude DOUBLE, longitude DOUBLE")
    got = {(r["_klat"], r["_klon"], r["primary_category"]): (r["_n"], r["_vsum"], r["_vn"])
           for r in spatial.radius_category_totals(sites, places, "score", leaf_points=leaf_points).collect()}
    d2 = ((_ecef(plat, plon)[:, None, :] - _ecef(lat, lon)[None, :, :]) ** 2).sum(-1)
    want = {}
    for i in range(m):
        for j in np.nonzero(d2[i] <= 500.0 ** 2)[0]:
            k = (float(plat[i]), float(plon[i]), cats[j])
            c, s_, vn = want.get(k, (0, 0.0, 0))
            want[k] = (c + 1, s_ + (vals[j] or 0.0), vn + (vals[j] is not None))
    assert set(got) == set(want)
    for k, (c, s_, vn) in want.items():
        assert (got[k][0], got[k][2]) == (c, vn) and abs(got[k][1] - s_) <= 1e-9


def test_radius_plans_have_no_pair_products(spark, capsys):
    """Every join in the cube count is an equi-join on cube ids: no cartesian or nested-loop product."""
    rows = [(49.28 + i * 1e-4, -123.12 + (i % 7) * 1e-4, "A" if i % 2 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    places = df.withColumn("score", F.lit(1.0))
    for out in (spatial.radius_counts(df, df, leaf_points=4),
                spatial.radius_category_totals(df.select("latitude", "longitude"), places, "score", leaf_points=4)):
        out.explain(mode="formatted")
        plan = capsys.readouterr().out
        assert "Join" in plan
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("radius_m,spread", [(50.0, 0.0005), (2000.0, 0.02)])
def test_cube_count_other_radii(spark, radius_m, spread):
    """The cube sizes follow the radius: small and large balls give the brute-force counts too."""
    rng = np.random.default_rng(3)
    n = 200
    lat = 49.28 + rng.normal(0, spread, n)
    lon = -123.12 + rng.normal(0, spread, n)
    cats = rng.choice(["A", "B"], n)
    df = spark.createDataFrame([(float(a), float(b), str(c)) for a, b, c in zip(lat, lon, cats)],
                               "latitude DOUBLE, longitude DOUBLE, primary_category STRING")
    got = {(r["_klat"], r["_klon"], r["_kcat"]): (r["_n_all"], r["_n_same"])
           for r in spatial.radius_counts(df, df, radius_m=radius_m, leaf_points=8).collect()}
    xyz = _ecef(lat, lon)
    near = ((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1) <= radius_m ** 2
    same = cats[:, None] == cats[None, :]
    assert got == {(float(lat[i]), float(lon[i]), str(cats[i])): (int(near[i].sum()), int((near[i] & same[i]).sum()))
                   for i in range(n)}


def test_radius_counts_on_empty_and_lone_rows(spark):
    schema = "latitude DOUBLE, longitude DOUBLE, primary_category STRING"
    empty = spark.createDataFrame([], schema)
    assert spatial.with_competitor_counts(empty).collect() == []
    one = spark.createDataFrame([(49.28, -123.12, "A"), (None, -123.1, "B")], schema)
    got = sorted(((r["primary_category"], r["competitor_count"], r["similar_cuisine_count"])
                  for r in spatial.with_competitor_counts(one).collect()))
    assert got == [("A", 0, 0), ("B", None, None)]
    sites = spark.createDataFrame([(1, 49.28, -123.12, "A")], "site_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
                                                              "category STRING")
    near = spatial.with_nearby_counts(sites, empty, site_category="category").collect()
    assert [(r["competitor_count"], r["similar_cuisine_count"]) for r in near] == [(0, 0)]
    assert spatial.nearby_category_profile(sites, empty.withColumn("v", F.lit(1.0)), "v").collect() == []


def test_grid_cells(spark):
    pts = [(49.0, -123.0)] * 5 + [(49.4, -122.8)]
    df = spark.createDataFrame(pts, "latitude DOUBLE, longitude DOUBLE")
    got = sorted((r["lat_bin"], r["lon_bin"], r["grid_competitor_count"], r["grid_similar_count"])
                 for r in spatial.grid_density(df).collect())
    assert got == [(0, 0, 4, 2)] * 5 + [(19, 19, 0, 0)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_of_many_values(spark, reuse):
    """400,000 values with long tails and ties, a third of them in one group, with and without reused exchanges."""
    rng = np.random.default_rng(7)
    v = np.concatenate([rng.pareto(0.3, 150_000), rng.normal(0, 1, 120_000).round(2), np.full(129_990, 5.0), [np.inf] * 10])
    frame = pd.DataFrame({"g": np.where(np.arange(len(v)) % 3 == 0, None, rng.integers(0, 3, len(v)).astype(str)), "v": v})
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.createDataFrame(frame).repartition(5)
        probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "q99": 0.99}
        whole = stats.exact_quantiles(df, "v", probs).first()
        assert whole["n"] == len(v) and [whole[q] for q in probs] == pytest.approx(np.quantile(v, list(probs.values())), rel=1e-12)
        for r in stats.exact_quantiles(df, "v", probs, by=["g"]).collect():
            own = frame[frame.g.isna() if r["g"] is None else frame.g == r["g"]].v
            assert r["n"] == len(own) and [r[q] for q in probs] == pytest.approx(np.quantile(own, list(probs.values())), rel=1e-12)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_exact_quantiles_match_numpy_under_skew(spark):
    rng = np.random.default_rng(3)
    groups = ["hot"] * 3000 + [f"g{i % 37}" for i in range(1500)] + [None] * 200
    vals = rng.integers(0, 50, len(groups)).astype(float)
    df = spark.createDataFrame(list(zip(groups, vals.tolist())), "g STRING, v DOUBLE").repartition(7)
    got = {r["g"]: r for r in stats.exact_quantiles(df, "v", {"q1": 0.25, "q9": 0.9}, by=["g"]).collect()}
    for g in set(groups):
        x = vals[[gg == g for gg in groups]]
        assert got[g]["n"] == len(x)
        assert abs(got[g]["q1"] - np.quantile(x, 0.25)) < 1e-9 and abs(got[g]["q9"] - np.quantile(x, 0.9)) < 1e-9


def test_medians_and_frequent_groups(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x DOUBLE")
    med = FE.column_medians(df, ["x"])
    assert med == {"x": 2.5}
    assert [r[0] for r in FE.impute_medians(df, med).collect()] == [1.0, 2.0, 3.0, 4.0, 2.5]
    few = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c STRING")
    assert stats.frequent_groups(few, "c", 5).count() == 4
    many = spark.createDataFrame([("a",)] * 5 + [("b",), (None,)], "c STRING")
    assert stats.frequent_groups(many, "c", 5).count() == 5


def test_feature_job_falls_back_to_licences(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    for name in ("gazetteer", "licences"):
        shutil.copy(f"{src}/{name}.parquet", tmp_path / f"{name}.parquet")
    for name in ("review_feed", "overview_feed"):
        t = pq.read_table(f"{src}/{name}.parquet")
        pq.write_table(t.slice(0, 10), tmp_path / f"{name}.parquet")
    out = PF.build_features(spark, str(tmp_path)).toPandas()
    lic = spark.read.parquet(f"{src}/licences.parquet")
    from sitelens.operators.licences import prepare_licences
    assert len(out) == prepare_licences(lic).count()
    assert (out.stars == 4.0).all() and (out.review_count == 10).all()
    assert abs(out.success_score - 0.6).max() < 1e-12
