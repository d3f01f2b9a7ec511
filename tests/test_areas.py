"""Neighbourhood jobs against SQL, and on made-up licences, listings and reviews."""

import pytest

from sitelens.operators import areas
from sitelens.operators.listings import resolve_category
from sitelens.plans import areas as P
from tests.oracle import assert_same, duck

CASES = [(P.run_rate_licences_from_listings, P.RATED_LICENCES_SQL), (P.run_neighbourhood_profile, P.NEIGHBOURHOOD_PROFILE_SQL),
         (P.run_area_category_saturation, P.CATEGORY_SATURATION_SQL)]
LICENCE = "licence_rsn BIGINT, businessname STRING, localarea STRING, street STRING, primary_category STRING, latitude DOUBLE, longitude DOUBLE, stars DOUBLE, review_count BIGINT"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    assert_same(job(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), sql)


def licences(spark, rows):
    return spark.createDataFrame([(i, f"n{i}", area, street, category, lat, lon, 4.0, 10) for i, area, street, category, lat, lon in rows], LICENCE)


def test_many_businesses_share_a_street(spark):
    table = licences(spark, [(i, "A", " 1  MAIN st, Unit 4", "Cafe", 49.1, -123.0) for i in range(50)] + [(99, None, None, "Cafe", 49.1, -123.0), (99, None, None, "Cafe", 49.1, -123.0)])
    listings = spark.createDataFrame([("b", "1 Main St", 3.0, 90), ("a", "1 main  ST,x", 5.0, 90), ("c", "1 Main St", 5.0, 7), ("d", "", 5.0, 900), (None, None, 5.0, 900)] * 20,
                                     "business_name STRING, address STRING, stars DOUBLE, review_count BIGINT")
    found = {r.licence_rsn: (r.listings, r.listing_name, r.stars, r.review_count) for r in areas.rate_licences(table, listings).collect()}
    assert found == {i: (60, "a", 5.0, 90) for i in range(50)} | {99: (0, None, 4.0, 10)}


def test_place_in_two_areas_and_repeated_review(spark):
    table = licences(spark, [(1, "A", "1 Main St", "Cafe", 0.0, 0.0), (2, "B", "2 Side St", "Pub", 0.0, 0.0), (3, "B", "1 MAIN ST", "Bar", 0.0, 0.0), (4, None, "x", "Bar", 0.0, 0.0)])
    feed = spark.createDataFrame([("p", "1 Main St"), ("p", "2 Side St"), ("q", "2 side st"), ("r", None)], "place_key STRING, street STRING")
    reviews = spark.createDataFrame([(1, "p", "great", 5), (1, "p", "great", 5), (2, "p", "awful", None), (3, "r", "great", 1)],
                                    "review_id BIGINT, place_key STRING, text STRING, rating INT")
    found = {r.localarea: tuple(r)[1:] for r in areas.neighbourhood_profile(table, feed, reviews).collect()}
    assert found == {"A": (1, "Cafe", 1, 2, 5.0, 0.5, 0.5), "B": (2, "Bar", 2, 2, 5.0, 0.5, 0.5), None: (1, "Bar", 0, 0, None, None, None)}


def test_absent_categories_count_in_the_median(spark):
    rows = [(i, area, "s", "Cafe", 49.1 + i / 100, -123.1 + i / 100) for i, area in enumerate("ABCDE")] + [(9, "A", "s", "Zoo", 49.1, -123.1), (10, "A", "s", "Cafe", 49.1, -123.1)]
    found = {(r.localarea, r.primary_category): r for r in areas.category_saturation(licences(spark, rows)).collect()}
    assert len(found) == 10 and found["B", "Zoo"].places == 0 == found["A", "Zoo"].metro_median
    assert found["A", "Zoo"].saturation is None and (found["A", "Zoo"]["rank"], found["E", "Zoo"]["rank"]) == (1, 2)
    assert abs(found["A", "Cafe"].saturation - 2) < 1e-9 and found["A", "Cafe"].density > found["B", "Cafe"].density


def test_category_of_the_first_column_that_exists(spark):
    df = spark.createDataFrame([(" Cafe , Bar", "x"), (", Bar", "x"), (None, "x"), ("Fine  Food", None)], "categories STRING, cuisine STRING")
    assert [r.category for r in resolve_category(df).collect()] == ["Cafe", "Fine  Food"]
    assert [r.category for r in resolve_category(df.drop("categories")).collect()] == ["x"] * 3
    assert resolve_category(df.select("cuisine").withColumnRenamed("cuisine", "other")).isEmpty()
