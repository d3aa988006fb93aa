"""Rental stand-in reports, the sales star and benchmark queries."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import rental, ssb
from tests.conftest import assert_same_rows

CASES = [
    (rental.revenue_top_titles, rental.REVENUE_TOP_TITLES_SQL),
    (rental.revenue_top_cities, rental.REVENUE_TOP_CITIES_SQL),
    (rental.revenue_top_months, rental.REVENUE_TOP_MONTHS_SQL),
    (rental.revenue_top_title_city_month, rental.REVENUE_TOP_TITLE_CITY_MONTH_SQL),
    (rental.denormalized_order_lines, rental.DENORMALIZED_ORDER_VIEW_SQL),
    (ssb.ssb_one_dim, ssb.SSB_ONE_DIM_SQL),
    (ssb.ssb_two_dim, ssb.SSB_TWO_DIM_SQL),
    (ssb.ssb_drill, ssb.SSB_DRILL_SQL),
    (ssb.ssb_colocated, ssb.SSB_COLOCATED_SQL),
    (ssb.lineorder, ssb.SSB_DISTRIBUTED_LAYOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_drill_is_ordered(spark, sf_mid):
    rows = ssb.ssb_drill(spark, sf_mid).collect()
    keys = [(r.year, -r.revenue, r.c_city, r.s_city) for r in rows]
    assert keys == sorted(keys)


def test_sales_star_and_reconcile(spark, sf_small, scratch):
    star = rental.build_sales_star(spark, sf_small, f"{scratch}/star", as_of="2024-01-31")
    fact = star["fact_sales"]
    n = fact.count()
    assert fact.select("sales_key").distinct().count() == n
    customers = star["dim_customer"]
    # Dense keys 1..n in natural-key order.
    rows = customers.select("c_custkey", "customer_key").orderBy("c_custkey").collect()
    assert [r.customer_key for r in rows] == list(range(1, len(rows) + 1))
    assert customers.where(F.col("start_date") != F.lit("2024-01-31").cast("date")).count() == 0
    normalized = rental.revenue_by_title_city_month(spark, sf_small, require_supplier=True)
    assert normalized.count() > 0
    diff = rental.reconcile(
        normalized, rental.star_revenue_by_title_city_month(star).select(normalized.columns),
        "only_normalized", "only_star",
    )
    assert diff.count() == 0


def test_layout_join_has_no_exchange(spark, sf_small, scratch, capsys):
    tables = ssb.store_ssb_layout(spark, sf_small, f"{scratch}/layout", buckets=4)
    on_layout = ssb.ssb_colocated_on_layout(tables)
    plain = ssb.ssb_colocated(spark, sf_small)
    assert on_layout.exceptAll(plain).count() == 0 and plain.exceptAll(on_layout).count() == 0
    joined = tables["lineorder"].join(tables["part"], F.col("l_partkey") == F.col("p_partkey"))
    joined.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan
