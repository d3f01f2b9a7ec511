import numpy as np
import pytest

from sitelens.plans import features as P
from tests.oracle import assert_same, duck

CASES = [
    (P.run_build_features, P.FEATURE_TABLE_SQL),
    (P.run_model_features, P.ENGINEERED_FEATURES_SQL),
    (P.run_composite_target, P.COMPOSITE_TARGET_SQL),
    (P.run_standardize_features, P.STANDARDIZED_FEATURES_SQL),
    (P.run_column_ranges, P.COLUMN_RANGES_SQL),
    (P.run_feature_correlations, P.FEATURE_CORRELATIONS_SQL),
    (P.run_frequent_categories, P.FREQUENT_CATEGORY_ROWS_SQL),
    (P.run_recommend_by_category, P.CATEGORY_RECOMMENDATIONS_SQL),
    (P.run_candidate_grid, P.CANDIDATE_GRID_SQL),
    (P.run_impute_candidate_attributes, P.IMPUTED_CANDIDATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duck(base), sql)


def test_split_and_label_laws(spark, data_root):
    from pyspark.sql import functions as F

    from sitelens.functions.scoring import gaussian_noise
    from sitelens.operators import features as FE
    base = f"{data_root}/sf0.1"
    s = P.run_train_test_split(spark, base).toPandas()
    assert len(s) > 1000 and abs(s.is_test.mean() - 0.2) <= 0.02
    t = FE.with_composite_target(P.build_features(spark, base))
    t = FE.with_training_label(t.withColumn("e", gaussian_noise(42, 0.05, F.col("business_name"), F.col("address"))))
    t = t.toPandas()
    assert t.label.between(0, 1).all()
    assert abs((t.label - t.target.clip(0, 1)).mean()) <= 0.01
    assert abs(t.e.std() - 0.05) <= 0.01
    again = P.run_training_labels(spark, base).toPandas()
    assert np.allclose(np.sort(again.label.to_numpy()), np.sort(t.label.to_numpy()))
