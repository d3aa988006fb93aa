"""Match diagnosis and review tables against SQL over the same data."""

import datetime as dt

import pytest

from starloom.catalog import read_table
from starloom.plans import play_matching, review_tables
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("root", ["sf_small", "odd_root"])
def test_match_diagnosis(spark, request, root):
    root = request.getfixturevalue(root)
    got = play_matching.play_match_diagnosis(spark, root)
    assert_same_rows(got, root, play_matching.PLAY_MATCH_DIAGNOSIS_SQL)


def test_grades_of_known_plays(spark):
    songs = spark.createDataFrame([("Ça Ira", "Élan", 1.5), ("Ça Ira", "Élan", 1.5)], "title string, artist_name string, duration double")
    plays = [("Ça Ira", "Élan", 1.500001), ("Ça Ira", "Élan", None), (" ça ira", "ÉLAN ", 1.5), ("ca ira", "Élan", 1.5), (None, "Élan", 1.5)]
    graded = play_matching.grade_matches(spark.createDataFrame(plays, "song string, artist string, length double"), songs)
    assert sorted(r.reason for r in graded.collect()) == ["length", "matched", "spelling", "unknown", "unknown"]


@pytest.mark.parametrize("root", ["sf_small", "odd_root"])
def test_products_of_reviews(spark, request, scratch, root):
    root = request.getfixturevalue(root)
    got = review_tables.reviews_normal_forms(spark, root, scratch)
    assert_same_rows(got, root, review_tables.REVIEWS_NORMAL_FORMS_SQL)
    counts = got.selectExpr("sum(review_count)", "sum(similar_count)").first()
    reviews = read_table(spark, root, "product_reviews").select("review_id").distinct().count()
    assert tuple(counts) == (reviews, spark.table("similar_products").count())
    assert spark.table("reviews").count() == reviews


def test_a_product_is_taken_whole_from_its_latest_review(spark, scratch):
    schema = (
        "review_id long, customer_id long, review_date date, review_rating int, product_id long, product_title string, "
        "product_sales_rank long, product_group string, product_category string, product_subcategory string, similar_product_ids array<long>"
    )
    rows = [
        (1, 1, dt.date(2024, 1, 2), 5, 7, "Old", 3, "g", "c", "s", [1]),
        (2, 1, dt.date(2024, 1, 2), 4, 7, "", None, "g", None, "s", [9, None, 9, 8]),
        (2, 1, dt.date(2024, 1, 2), 4, 7, "", None, "g", None, "s", [9, None, 9, 8]),
        (3, 2, dt.date(2024, 1, 1), 1, 8, "a\nb", 1, "g", "c", "s", None),
    ]
    tables = review_tables.split_reviews(spark.createDataFrame(rows, schema), scratch)
    assert sorted(map(tuple, tables["products"].collect())) == [(7, "", None, "g", None, "s", 2, 2), (8, "a\nb", 1, "g", "c", "s", 1, 0)]
    assert sorted(map(tuple, tables["similar_products"].collect())) == [(7, 8), (7, 9)]
