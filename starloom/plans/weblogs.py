"""Web-server access logs: parse lines into a typed table, then report.

Lines follow the common log format. A line that does not match keeps its
text with ``parsed = false`` and NULL fields, so nothing is dropped
silently. Parsing is a handful of built-in regular-expression calls per
line, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.functions.text import regex_groups
from starloom.operators.ranking import top_k

# Common log format: host, identity, user, [time zone], "method path protocol",
# status, size. \S, \s, \w and \d have their ASCII meaning.
LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
)
LOG_FIELDS = [
    "host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
    "response_code", "content_size",
]
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed access-log rows, one per input line."""
    g = regex_groups(col, LOG_PATTERN, LOG_FIELDS)
    size = g["content_size"]
    return lines.select(
        F.col(col).alias("value"),
        g["host"].alias("host"),
        g["client_identd"].alias("client_identd"),
        g["user_id"].alias("user_id"),
        F.try_to_timestamp(g["date_time"], F.lit(LOG_TIME_FORMAT)).alias("date_time"),
        g["method"].alias("method"),
        g["endpoint"].alias("endpoint"),
        g["protocol"].alias("protocol"),
        g["response_code"].try_cast("int").alias("response_code"),
        F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long")).alias("content_size"),
        F.col(col).rlike(LOG_PATTERN).alias("parsed"),
    )


def access_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Parse every access-log line."""
    return parse_access_log(read_table(spark, root, "access_log"))


def unparsed_lines(table: DataFrame) -> int:
    """Number of lines that did not parse (a one-number report)."""
    return table.where(~F.col("parsed")).count()


def access_log_unparsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The number of access-log lines that do not parse, as a one-row report."""
    table = access_log_table(spark, root)
    return table.agg(F.count_if(~F.col("parsed")).alias("unparsed_lines"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return access_log_table(spark, root).where(F.col("parsed"))


def top_hosts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most parsed requests."""
    counts = _parsed(spark, root).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("host").asc()], k)


def top_endpoints(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints."""
    counts = _parsed(spark, root).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("endpoint").asc()], k)


def largest_responses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` requests with the largest bodies, sizes compared as numbers."""
    rows = _parsed(spark, root).select("value", "host", "endpoint", "content_size")
    return top_k(rows, [F.col("content_size").desc_nulls_last(), F.col("value").asc()], k)


def log_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct whole line, blank and junk lines included."""
    lines = read_table(spark, root, "access_log")
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))


def approx_distinct_hosts_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per UTC day (HyperLogLog++)."""
    parsed = _parsed(spark, root)
    return parsed.groupBy(F.to_date("date_time").alias("day")).agg(
        F.approx_count_distinct("host", rsd).cast("long").alias("hosts")
    )


def visits_of(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per host in a parsed access log: requests of which none comes
    more than ``gap_minutes`` after the one before it.

    Requests of one host at the same time are combined before the shuffle,
    so a crawler sends a row for each second at most.
    """
    # A request exactly at the end of a session window still belongs to it.
    window = F.session_window("date_time", f"{gap_minutes} minutes")
    return requests.groupBy("host", window.alias("visit")).agg(
        F.min("date_time").alias("visit_start"),
        F.max("date_time").alias("visit_end"),
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0).cast("long")).alias("bytes"),
    ).drop("visit")


def web_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each host: when they began and ended, and what they requested."""
    return visits_of(_parsed(spark, root).where(F.col("date_time").isNotNull()))


_PATTERN_SQL = LOG_PATTERN.replace("'", "''")


def _group_sql(i: int) -> str:
    return f"regexp_extract(value, '{_PATTERN_SQL}', {i})"


_PARSED_SQL = f"regexp_matches(value, '{_PATTERN_SQL}')"

ACCESS_LOG_TABLE_SQL = f"""
SELECT value,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(1)} END AS host,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(2)} END AS client_identd,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(3)} END AS user_id,
       CASE WHEN {_PARSED_SQL} THEN CAST(try_strptime({_group_sql(4)}, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) END AS date_time,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(5)} END AS method,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(6)} END AS endpoint,
       CASE WHEN {_PARSED_SQL} THEN {_group_sql(7)} END AS protocol,
       CASE WHEN {_PARSED_SQL} THEN TRY_CAST({_group_sql(8)} AS INTEGER) END AS response_code,
       CASE WHEN {_PARSED_SQL} THEN (CASE WHEN {_group_sql(9)} = '-' THEN 0
                                          ELSE TRY_CAST({_group_sql(9)} AS BIGINT) END) END AS content_size,
       {_PARSED_SQL} AS parsed
FROM access_log
"""

TOP_HOSTS_SQL = f"""
SELECT host, COUNT(*) AS requests FROM ({ACCESS_LOG_TABLE_SQL}) t WHERE parsed
GROUP BY host ORDER BY requests DESC, host ASC LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, COUNT(*) AS requests FROM ({ACCESS_LOG_TABLE_SQL}) t WHERE parsed
GROUP BY endpoint ORDER BY requests DESC, endpoint ASC LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT value, host, endpoint, content_size FROM ({ACCESS_LOG_TABLE_SQL}) t WHERE parsed
ORDER BY content_size DESC NULLS LAST, value ASC LIMIT 10
"""

LOG_LINE_COUNTS_SQL = "SELECT value, COUNT(*) AS occurrences FROM access_log GROUP BY value"

EXACT_DISTINCT_HOSTS_PER_DAY_SQL = f"""
SELECT CAST(date_time AS DATE) AS day, COUNT(DISTINCT host) AS hosts
FROM ({ACCESS_LOG_TABLE_SQL}) t WHERE parsed GROUP BY 1
"""

ACCESS_LOG_UNPARSED_LINES_SQL = f"""
SELECT COUNT(*) FILTER (WHERE NOT {_PARSED_SQL}) AS unparsed_lines FROM access_log
"""

WEB_VISITS_SQL = f"""
WITH requests AS (
    SELECT host, date_time, content_size,
           date_time - LAG(date_time) OVER (PARTITION BY host ORDER BY date_time) AS pause
    FROM ({ACCESS_LOG_TABLE_SQL}) t WHERE parsed AND date_time IS NOT NULL
),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY host ORDER BY date_time) AS visit
    FROM requests
)
SELECT host, MIN(date_time) AS visit_start, MAX(date_time) AS visit_end, COUNT(*) AS requests,
       COALESCE(SUM(content_size), 0)::BIGINT AS bytes
FROM numbered GROUP BY host, visit
"""
