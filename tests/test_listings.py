import pytest

from sitelens.plans import listings as P
from tests.oracle import assert_same, duck

CASES = [
    (P.run_combine_listings, P.COMBINED_LISTINGS_SQL),
    (P.run_success_scores, P.SUCCESS_SCORES_SQL),
    (P.run_score_bands, P.SCORE_BANDS_SQL),
    (P.run_category_counts, P.CATEGORY_COUNTS_SQL),
    (P.run_label_encode_categories, P.CATEGORY_CODES_SQL),
    (P.run_describe_success, P.SUCCESS_SUMMARY_SQL),
    (P.run_success_histogram, P.SUCCESS_HISTOGRAM_SQL),
    (P.run_review_count_box_stats, P.REVIEW_COUNT_BOX_SQL),
    (P.run_geocode_listings, P.GEOCODED_LISTINGS_SQL),
    (P.run_geocode_miss_report, P.GEOCODE_MISSES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duck(base), sql)
