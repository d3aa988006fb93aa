"""Each user's plan over time, so that a play can be read with the plan that
was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.periods import merge_periods
from starloom.plans.music import known_user, read_log
from starloom.session import scratch_path


def load_user_plans(log: DataFrame, path: str) -> DataFrame:
    """Add log rows to the plan history at ``path``; late events correct the
    periods that are stored there. Returns the whole history."""
    events = log.where(known_user()).select(F.col("userId").alias("user_id"), "level", "ts", "sessionId", "itemInSession")
    return merge_periods(events, path, "user_id", "level", "ts", ["sessionId", "itemInSession"])


def user_plan_history(spark: SparkSession, root: str, out: str | None = None, loads: int = 2) -> DataFrame:
    """Periods of every user's plan: the log arrives in ``loads`` deliveries
    that overlap in time, each session in one of them."""
    out = out or scratch_path(spark, "user_plan_history")
    log = read_log(spark, root)
    for load in range(loads):
        history = load_user_plans(log.where(F.pmod(F.xxhash64("sessionId"), F.lit(loads)) == load), out)
    return history


USER_PLAN_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT userId, level, ts, sessionId, itemInSession FROM activity_log
  WHERE userId IS NOT NULL AND userId <> ''),
c AS (
  SELECT *, CASE WHEN lag(level) OVER w IS NOT DISTINCT FROM level AND lag(ts) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new
  FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
p AS (
  SELECT *, SUM(new) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS period FROM c),
g AS (
  SELECT userId, period, any_value(level) AS level, MIN(ts) AS t, COUNT(*) AS events FROM p GROUP BY 1, 2)
SELECT userId AS user_id, CAST(period AS INTEGER) AS period, level, epoch_ms(t) AS valid_from,
       epoch_ms(lead(t) OVER w) AS valid_to, lead(t) OVER w IS NULL AS is_current, events
FROM g WINDOW w AS (PARTITION BY userId ORDER BY period)
"""
