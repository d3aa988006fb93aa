"""Revenue cubes against DuckDB, and the cube = grouping sets = union law."""

import pytest

from starloom.plans import revenue
from tests.conftest import assert_same_rows

CASES = [
    (revenue.revenue_cube, revenue.REVENUE_CUBE_SQL),
    (revenue.revenue_grouping_sets, revenue.REVENUE_GROUPING_SETS_SQL),
    (revenue.revenue_cube_by_region, revenue.REVENUE_CUBE_BY_REGION_SQL),
    (revenue.revenue_cells, revenue.REVENUE_CELLS_SQL),
    (revenue.revenue_slice, revenue.REVENUE_SLICE_SQL),
    (revenue.revenue_dice, revenue.REVENUE_DICE_SQL),
    (revenue.revenue_roll_up, revenue.REVENUE_ROLL_UP_SQL),
    (revenue.revenue_drill_down, revenue.REVENUE_DRILL_DOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_cube_equals_grouping_sets_and_union(spark, sf_small):
    cube = revenue.revenue_cube(spark, sf_small)
    sets = revenue.revenue_grouping_sets(spark, sf_small)
    union = revenue.revenue_union_of_groupings(spark, sf_small)
    assert cube.exceptAll(sets).count() == 0 and sets.exceptAll(cube).count() == 0
    assert cube.exceptAll(union).count() == 0 and union.exceptAll(cube).count() == 0


def test_cube_row_count(spark, sf_small):
    assert revenue.revenue_cube(spark, sf_small).count() == 143


def test_cube_scan_prunes_columns(spark, sf_small, capsys):
    revenue.revenue_cube(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<l_orderkey:bigint,l_suppkey:bigint,l_extendedprice:double>" in plan
    assert "l_returnflag" not in plan and "l_tax" not in plan
