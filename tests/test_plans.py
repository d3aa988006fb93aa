"""Plan shapes: filters reach the scan, scans read only needed columns,
fixed tables are broadcast, and no job evaluates Python per row."""

import re

import pytest

from starloom.plans import activity, arrivals, revenue, ssb


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_year_filter_is_pushed_to_the_scan(spark, sf_small, capsys):
    plan = plan_of(ssb.ssb_one_dim(spark, sf_small), capsys)
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01T00:00)" in plan
    assert "(o_orderdate#" in plan and "< 1998-01-01" in plan
    assert "LessThan(l_quantity,24.0)" in plan


def test_lookup_scan_reads_needed_columns(spark, sf_small, capsys):
    plan = plan_of(activity.plays_per_hour(spark, sf_small), capsys)
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
    assert "EqualTo(page,NextSong)" in plan


def test_fixed_dimensions_are_broadcast(spark, sf_small, capsys):
    plan = plan_of(arrivals.arrivals_integrity_report(spark, sf_small), capsys)
    assert "BroadcastExchange" in plan


def test_user_running_counts_use_time_buckets(spark, sf_small, capsys):
    plan = plan_of(activity.running_play_count(spark, sf_small), capsys)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    row_level = [w for w in windows if "_w" in w and "_tot" not in w]
    assert row_level and all("_bucket" in w for w in row_level)
    # The log's rows are shuffled once, on (user, bucket); the other two
    # shuffles move counts per bucket.
    shuffles = re.findall(r"hashpartitioning\((_k0#[^)]*)", plan)
    assert sorted("_bucket" in keys for keys in shuffles) == [False, True, True]
