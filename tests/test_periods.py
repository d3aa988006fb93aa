"""Dated periods: runs of equal values, corrected by late events."""

import datetime as dt
import random

import pytest

from starloom.operators.periods import value_periods
from starloom.plans.user_plans import USER_PLAN_HISTORY_SQL, load_user_plans, user_plan_history
from tests.conftest import assert_same_rows

SCHEMA = "userId string, level string, ts long, sessionId long, itemInSession int"
HOUR = 3_600_000


def at(hours):
    return dt.datetime(1970, 1, 1) + dt.timedelta(hours=hours)


def test_a_late_event_splits_a_period(spark, scratch):
    def load(*rows):
        found = load_user_plans(spark.createDataFrame(rows, SCHEMA), scratch).collect()
        return sorted((r.user_id, r.period, r.level, r.valid_from, r.valid_to, r.is_current, r.events) for r in found)

    first = load(("a", "free", HOUR, 1, 0), ("a", "free", 9 * HOUR, 1, 1), ("b", "paid", HOUR, 2, 0), ("", "paid", HOUR, 3, 0))
    other = ("b", 1, "paid", at(1), None, True, 1)
    assert first == [("a", 1, "free", at(1), None, True, 2), other]
    late = ("a", "paid", 5 * HOUR, 4, 0)
    want = [("a", 1, "free", at(1), at(5), False, 1), ("a", 2, "paid", at(5), at(9), False, 1), ("a", 3, "free", at(9), None, True, 1), other]
    assert load(late) == want
    assert load(late, late) == want


def test_loads_in_any_number_and_order_agree(spark, scratch):
    rng = random.Random(1)
    rows = [(str(rng.randrange(4)), rng.choice(["free", "free", "paid"]), rng.randrange(12) * HOUR // 2, k // 5, k % 5) for k in range(300)]
    one = load_user_plans(spark.createDataFrame(rows, SCHEMA), f"{scratch}/one").collect()
    rng.shuffle(rows)
    for part in (rows[:80], rows[50:200], rows[200:]):
        many = load_user_plans(spark.createDataFrame(part, SCHEMA), f"{scratch}/many")
    assert set(many.collect()) == set(one) and many.count() == len(one)
    assert sum(r.events for r in one) == len(rows)


def test_events_are_dealt_by_time_and_sorted_once(spark, capsys):
    rows = [("a", "free", k * HOUR // 4, 1, k) for k in range(40)] + [("a", None, 10 * HOUR, 2, 0)] * 2
    periods = value_periods(spark.createDataFrame(rows, SCHEMA), "userId", "level", "ts", ["sessionId", "itemInSession"])
    periods.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line or "Exchange " in line]
    # From the result down: periods of a key, then runs of a slice.
    assert ["Sort" if "Sort [" in line else "Exchange" for line in steps] == ["Sort", "Exchange"] * 2
    assert "_slice" in steps[3]
    assert sorted((r.period, r.level, r.valid_from, r.events) for r in periods.collect()) == [(1, "free", at(0), 40), (2, None, at(10), 1)]


@pytest.mark.parametrize("loads", [1, 3])
def test_history_of_the_log(spark, odd_root, scratch, loads):
    assert_same_rows(user_plan_history(spark, odd_root, scratch, loads), odd_root, USER_PLAN_HISTORY_SQL)
