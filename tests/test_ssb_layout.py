"""The benchmark queries agree on the plain tables and the stored layout."""

import pytest

from starloom.plans import ssb
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("root", ["sf_mid", "odd_root"])
def test_layouts_agree(spark, request, scratch, root):
    root = request.getfixturevalue(root)
    got = ssb.ssb_layout_comparison(spark, root, scratch)
    assert_same_rows(got, root, ssb.SSB_LAYOUT_COMPARISON_SQL)


def test_differences_are_counted(spark):
    one = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, None)], "k string, revenue double")
    other = spark.createDataFrame([("a", 1.0), (None, None), ("b", 2.0)], "k string, revenue double")
    row = ssb.compare_results("x", one, other).first()
    assert (row.query, row.result_rows, row.revenue, row.differing_rows) == ("x", 3, 2, 2)


def test_parts_join_stored_lines_without_an_exchange(spark, sf_small, scratch, capsys, monkeypatch):
    monkeypatch.setattr(ssb, "BUCKET_LINES", 300)
    tables = ssb.store_ssb_layout(spark, sf_small, scratch, database="ssb_layout_many")
    lines = tables["lineorder"]
    buckets = lines.select(ssb.F.input_file_name()).distinct().count()
    assert 16 < buckets <= -(-lines.count() // 300)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines.join(tables["part"], ssb.F.col("l_partkey") == ssb.F.col("p_partkey")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
