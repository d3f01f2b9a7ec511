"""The feature job and the queries derived from the scored place table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.geo import DOWNTOWN
from sitelens.operators import features as FE
from sitelens.operators import listings as L
from sitelens.operators import spatial, stats
from sitelens.plans.licences import PREPARED_LICENCES_SQL, prepared_licences
from sitelens.plans.listings import GEOCODED_LISTINGS_SQL, geocoded_listings
from sitelens.plans.catalog import published, published_path
from sitelens.session import run_folder
from sitelens.sources.sinks import write_feature_collection, write_feature_table
from sitelens.sources.tables import read_table

FEATURE_COLUMNS = ["business_name", "address", "primary_category", "latitude", "longitude", "stars",
                   "review_count", "price_level", "competitor_count", "similar_cuisine_count", "success_score"]
MIN_LISTINGS = 50

def choose_source(spark: SparkSession, base: str) -> DataFrame:
    """Geocoded listings when there are more than 50, else the prepared licences, in one schema."""
    listings = geocoded_listings(spark, base)
    enough = listings.limit(MIN_LISTINGS + 1).count() > MIN_LISTINGS
    if enough:
        src = listings
    else:
        src = prepared_licences(spark, base).withColumnsRenamed({"businessname": "business_name",
                                                                 "street": "address"})
    return src.select("business_name", "address", "primary_category", "latitude", "longitude", "stars",
                      "review_count", "price_level")


def build_features(spark: SparkSession, base: str, radius_m: float = 500.0) -> DataFrame:
    """Count competitors, impute base columns by their medians and score every place.

    The counted table is written once to the shared folder (this also cuts the
    lineage), medians are computed from it, and the scored table is written with
    its feature name list.  Later queries in the session read that table.
    """
    inputs = ("review_feed", "overview_feed", "gazetteer", "licences")
    done = published_path(spark, f"features-{radius_m}", base, inputs)
    if done:
        return spark.read.parquet(f"{spark.read.parquet(done).first()['folder']}/table")

    def build() -> DataFrame:
        folder = run_folder(spark, "features")
        counted = spatial.with_competitor_counts(choose_source(spark, base), radius_m=radius_m)
        counted.write.mode("overwrite").parquet(f"{folder}/counted")
        counted = spark.read.parquet(f"{folder}/counted")
        medians = FE.column_medians(counted, FE.BASE_NUMERIC)
        scored = L.with_success_score(FE.impute_medians(counted, medians)).select(*FEATURE_COLUMNS)
        write_feature_table(scored, FE.BASE_NUMERIC, folder)
        # The published entry is the folder holding the table and its feature names.
        return spark.createDataFrame([(folder,)], "folder STRING")

    marker = published(spark, f"features-{radius_m}", base, inputs, build)
    folder = marker.first()["folder"]
    return spark.read.parquet(f"{folder}/table")


def run_build_features(spark: SparkSession, base: str) -> DataFrame:
    return build_features(spark, base)


def modelling_table(spark: SparkSession, base: str) -> DataFrame:
    """Scored places with engineered features, composite target, noisy label and split flag."""
    t = FE.with_model_features(build_features(spark, base))
    t = FE.with_composite_target(t)
    t = FE.with_training_label(t)
    return FE.with_test_flag(t)


def run_model_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.with_model_features(build_features(spark, base)).select(*FE.KEY, *FE.ENGINEERED)


def run_composite_target(spark: SparkSession, base: str) -> DataFrame:
    return FE.with_composite_target(build_features(spark, base)).select(*FE.KEY, "target")


def run_training_labels(spark: SparkSession, base: str) -> DataFrame:
    t = FE.with_training_label(FE.with_composite_target(build_features(spark, base)))
    return t.select(*FE.KEY, "target", "label")


def run_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return FE.with_test_flag(build_features(spark, base)).select(*FE.KEY, "is_test")


def standardized(spark: SparkSession, base: str) -> DataFrame:
    return FE.standardize(build_features(spark, base), FE.CLUSTER_FEATURES)


def run_standardize_features(spark: SparkSession, base: str) -> DataFrame:
    return standardized(spark, base).select(*FE.KEY, *[f"z_{c}" for c in FE.CLUSTER_FEATURES])


def run_column_ranges(spark: SparkSession, base: str) -> DataFrame:
    cols = FE.BASE_NUMERIC + ["success_score"]
    return stats.column_ranges(build_features(spark, base), cols)


def run_feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_long(build_features(spark, base), FE.CLUSTER_FEATURES + ["success_score"])


def run_correlated_feature_pairs(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    cols = FE.MODEL_FEATURES
    t = FE.with_model_features(build_features(spark, base))
    pos = {c: i for i, c in enumerate(cols)}
    long = stats.correlation_long(t, cols)
    order = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(pos[c]))])
    return long.where((order[F.col("x")] < order[F.col("y")]) & (F.abs("r") > threshold)) \
        .select(F.col("x").alias("feature_a"), F.col("y").alias("feature_b"), "r")


def run_constant_features(spark: SparkSession, base: str) -> DataFrame:
    t = FE.with_model_features(build_features(spark, base))
    return FE.feature_variation(t, ["price_level"] + FE.MODEL_FEATURES, FE.ENGINEERED)


def run_frequent_categories(spark: SparkSession, base: str) -> DataFrame:
    kept = stats.frequent_groups(build_features(spark, base), "primary_category", 5)
    return kept.select("business_name", "address", "primary_category", "success_score")


def recommendations(places: DataFrame, min_count: int = 5) -> DataFrame:
    """Best place per frequent category, categories ranked by place count, then name."""
    kept = stats.frequent_groups(places, "primary_category", min_count)
    payload = F.struct("business_name", "address", "success_score", "review_count", "stars", "longitude", "latitude")
    best = kept.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("_places"),
        F.min_by(payload, F.struct((-F.col("success_score")).alias("s"), "business_name", "address")).alias("_b"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("_places").desc(), F.col("primary_category"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("primary_category").alias("cuisine"),
        F.coalesce(F.col("_b.business_name"), F.lit("Unknown Restaurant")).alias("recommended_restaurant"),
        F.concat_ws(" @ ", F.col("_b.business_name"), F.col("_b.address")).alias("business_id"),
        F.col("_b.success_score").alias("success_score"),
        F.col("_b.review_count").cast("bigint").alias("review_count"),
        F.col("_b.stars").alias("stars"),
        F.col("_b.longitude").alias("longitude"),
        F.col("_b.latitude").alias("latitude"),
    )


def run_recommend_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Recommend one place per frequent category and publish them as a GeoJSON FeatureCollection."""
    recs = recommendations(build_features(spark, base))
    folder = run_folder(spark, "recommendations")
    recs.write.mode("overwrite").parquet(f"{folder}/table")
    recs = spark.read.parquet(f"{folder}/table")
    write_feature_collection(recs.orderBy("rank"), f"{folder}/geojson")
    return recs


def candidate_grid(places: DataFrame, n: int = 20, pad: float = 0.1) -> DataFrame:
    """n x n points over the places' box padded by ``pad`` of each range, ends included."""
    b = places.agg(F.min("latitude").alias("a"), F.max("latitude").alias("b"),
                   F.min("longitude").alias("c"), F.max("longitude").alias("d"))
    a, bb = b.select("a").scalar(), b.select("b").scalar()
    c, d = b.select("c").scalar(), b.select("d").scalar()
    lat_lo, lat_hi = a - pad * (bb - a), bb + pad * (bb - a)
    lon_lo, lon_hi = c - pad * (d - c), d + pad * (d - c)
    ij = places.sparkSession.range(n * n).select((F.col("id") / n).cast("int").alias("i"),
                                                   (F.col("id") % n).cast("int").alias("j"))
    return ij.select("i", "j",
                     (lat_lo + F.col("i") * (lat_hi - lat_lo) / (n - 1)).alias("latitude"),
                     (lon_lo + F.col("j") * (lon_hi - lon_lo) / (n - 1)).alias("longitude"))


def run_candidate_grid(spark: SparkSession, base: str) -> DataFrame:
    return candidate_grid(build_features(spark, base))


def run_impute_candidate_attributes(spark: SparkSession, base: str) -> DataFrame:
    sites = read_table(spark, base, "candidate_sites")
    cols = ["stars", "review_count", "price_level"]
    medians = FE.column_medians(sites, cols, finite_only=True)
    out = sites.select("site_id", "latitude", "longitude", "category",
                       *[F.col(c).cast("double").alias(c) for c in cols])
    return FE.impute_medians(out, medians, infinite_as_null=True)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables (radius counts by brute force).

FEATURE_TABLE_SQL = f"""
WITH g AS ({GEOCODED_LISTINGS_SQL}),
l AS ({PREPARED_LICENCES_SQL}),
src AS (
  SELECT business_name, address, primary_category, latitude, longitude, stars, review_count, price_level
  FROM g WHERE (SELECT count(*) FROM g) > {MIN_LISTINGS}
  UNION ALL
  SELECT businessname, street, primary_category, latitude, longitude, stars, review_count, price_level
  FROM l WHERE (SELECT count(*) FROM g) <= {MIN_LISTINGS}
),
p AS (SELECT row_number() OVER () AS rid, * FROM src),
e AS (SELECT rid, primary_category,
             nr * cos(phi) * cos(lam) AS x, nr * cos(phi) * sin(lam) AS y, nr * (1 - 6.69437999014e-3) * sin(phi) AS z
      FROM (SELECT *, 6378137.0 / sqrt(1 - 6.69437999014e-3 * pow(sin(radians(latitude)), 2)) AS nr,
                   radians(latitude) AS phi, radians(longitude) AS lam FROM p)),
c AS (SELECT a.rid, count(b.rid) AS competitor_count,
             count(b.rid) FILTER (WHERE a.primary_category = b.primary_category) AS similar_cuisine_count
      FROM e a LEFT JOIN e b
        ON a.rid <> b.rid AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2) <= 250000.0
      GROUP BY a.rid),
v AS (SELECT p.*, c.competitor_count, c.similar_cuisine_count,
             ln(1 + CASE WHEN review_count IS NULL OR review_count < 1 THEN 1 ELSE review_count END) AS lv
      FROM p JOIN c USING (rid)),
m AS (SELECT min(lv) AS lo, max(lv) AS hi FROM v)
SELECT business_name, address, primary_category, latitude, longitude, stars, review_count, price_level,
       competitor_count, similar_cuisine_count,
       0.4 * coalesce((stars - 1) / 4, 0.5) + 0.4 * CASE WHEN hi = lo THEN 0.5 ELSE (lv - lo) / (hi - lo) END + 0.1
         AS success_score
FROM v, m
"""

ENGINEERED_FEATURES_SQL = f"""
SELECT business_name, address,
  111 * sqrt(pow(latitude - {DOWNTOWN[0]}, 2) + pow(longitude - ({DOWNTOWN[1]}), 2)) AS distance_from_downtown,
  latitude * longitude AS lat_lon_interaction,
  similar_cuisine_count / (competitor_count + 1.0) AS competition_ratio,
  CAST(competitor_count * similar_cuisine_count AS DOUBLE) AS market_saturation,
  stars * ln(1 + review_count) AS rating_popularity,
  review_count / (stars + 0.1) AS review_per_star,
  ln(1 + review_count) AS log_review_count,
  ln(1 + competitor_count) AS log_competitor_count,
  ln(1 + similar_cuisine_count) AS log_similar_cuisine_count,
  stars * stars AS stars_squared,
  CAST(review_count AS DOUBLE) * review_count AS review_count_squared
FROM ({FEATURE_TABLE_SQL})
"""

COMPOSITE_TARGET_SQL = f"""
WITH f AS (SELECT *, ln(1 + review_count) AS lv,
                  sqrt(pow(latitude - {DOWNTOWN[0]}, 2) + pow(longitude - ({DOWNTOWN[1]}), 2)) AS d
           FROM ({FEATURE_TABLE_SQL})),
m AS (SELECT min(lv) AS lo, max(lv) AS hi, max(d) AS dmax, max(competitor_count) AS cmax FROM f)
SELECT business_name, address,
  0.4 * least(1.0, greatest(0.0, (stars - 1) / 4)) + 0.3 * (lv - lo) / (hi - lo + 1e-8)
  + 0.2 * (1 - d / dmax) + 0.1 * (1 - competitor_count / (cmax + 1.0)) AS target
FROM f, m
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FE.CLUSTER_FEATURES)} FROM f)
SELECT business_name, address,
  {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
             for c in FE.CLUSTER_FEATURES)}
FROM f, s
"""

COLUMN_RANGES_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean, count(DISTINCT {c}) AS distinct_values FROM f"
    for c in FE.BASE_NUMERIC + ["success_score"])}
"""


def _corr_sql(table: str, cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count({a} + {b}) >= 2 AND var_samp(CASE WHEN {b} IS NOT NULL "
                f"THEN {a} END) > 0 AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
                f"THEN corr({a}, {b}) END AS r FROM {table}")
    return " UNION ALL ".join(parts)


FEATURE_CORRELATIONS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
{_corr_sql("f", FE.CLUSTER_FEATURES + ["success_score"])}
"""

FREQUENT_CATEGORY_ROWS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
c AS (SELECT primary_category FROM f WHERE primary_category IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
SELECT business_name, address, primary_category, success_score FROM f
WHERE primary_category IN (SELECT primary_category FROM c) OR (SELECT count(*) FROM c) = 0
"""

CATEGORY_RECOMMENDATIONS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
c AS (SELECT primary_category FROM f WHERE primary_category IS NOT NULL GROUP BY 1 HAVING count(*) >= 5),
k AS (SELECT * FROM f WHERE primary_category IN (SELECT primary_category FROM c) OR (SELECT count(*) FROM c) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY primary_category ORDER BY success_score DESC,
                                   business_name NULLS FIRST, address NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY primary_category) AS places FROM k)
SELECT CAST(row_number() OVER (ORDER BY places DESC, primary_category) AS INTEGER) AS rank,
       primary_category AS cuisine, coalesce(business_name, 'Unknown Restaurant') AS recommended_restaurant,
       concat_ws(' @ ', business_name, address) AS business_id, success_score, review_count, stars,
       longitude, latitude
FROM r WHERE rn = 1
"""

CANDIDATE_GRID_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
b AS (SELECT min(latitude) AS a, max(latitude) AS b, min(longitude) AS c, max(longitude) AS d FROM f),
e AS (SELECT a - 0.1 * (b - a) AS alo, b + 0.1 * (b - a) AS ahi, c - 0.1 * (d - c) AS olo, d + 0.1 * (d - c) AS ohi FROM b)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       alo + i * (ahi - alo) / 19 AS latitude, olo + j * (ohi - olo) / 19 AS longitude
FROM range(20) ti(i), range(20) tj(j), e
"""

IMPUTED_CANDIDATES_SQL = """
WITH m AS (SELECT median(stars) FILTER (WHERE isfinite(stars)) AS ms,
                  median(CAST(review_count AS DOUBLE)) AS mr,
                  median(CAST(price_level AS DOUBLE)) AS mp FROM candidate_sites)
SELECT site_id, latitude, longitude, category,
       coalesce(CASE WHEN isfinite(stars) THEN stars END, ms) AS stars,
       coalesce(CAST(review_count AS DOUBLE), mr) AS review_count,
       coalesce(CAST(price_level AS DOUBLE), mp) AS price_level
FROM candidate_sites, m
"""
