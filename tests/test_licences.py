import pytest

from sitelens.plans import licences as P
from tests.oracle import assert_same, duck

CASES = [
    (P.run_prepare_licences, P.PREPARED_LICENCES_SQL),
    (P.run_licence_status_summary, P.LICENCE_STATUS_SQL),
    (P.run_licence_area_competition, P.LICENCE_AREA_MIX_SQL),
    (P.run_competitor_counts, P.LICENCE_COMPETITION_SQL),
    (P.run_grid_density, P.LICENCE_GRID_SQL),
    (P.run_licence_opening_trend, P.LICENCE_OPENINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duck(base), sql)


def test_opening_trend_years(spark):
    from datetime import datetime

    from sitelens.operators.licences import opening_trend

    def ts(y):
        return datetime(y, 6, 1)

    rows = [(1, "Restaurant Class 1", "Issued", "Downtown", ts(2022)), (1, "Restaurant Class 1", "Issued", "Downtown", ts(2022)),
            (2, "Cafe", "Inactive", "Downtown", ts(2022)), (3, "Cafe", "Active", "Downtown", ts(2024)),
            (4, "Office", "Issued", "Downtown", ts(2023)), (5, "Cafe", "Issued", "Downtown", None),
            (6, "Cafe", "Issued", None, ts(2023)), (7, "Cafe", "issued ", None, ts(2024))]
    df = spark.createDataFrame(rows, "licence_rsn BIGINT, businesstype STRING, status STRING, localarea STRING, "
                                     "issueddate TIMESTAMP")
    got = {(r["localarea"], r["issue_year"]): (r["opened"], r["still_active"], r["prior_opened"], r["change"])
           for r in opening_trend(df).collect()}
    assert got == {("Downtown", 2022): (2, 1, 0, 2), ("Downtown", 2024): (1, 1, 0, 1),
                   (None, 2023): (1, 1, 0, 1), (None, 2024): (1, 0, 1, 0)}
