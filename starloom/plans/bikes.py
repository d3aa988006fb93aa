"""Bike-share marts: station traffic, rider cohorts, bike summaries, and a
month-partitioned trip table loaded by backfill."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.catalog import read_dimension, read_table
from starloom.operators.aggregates import fact_summary
from starloom.operators.quality import check_has_rows, raise_on_failure
from starloom.session import scratch_path
from starloom.sinks.tables import replace_table
from starloom.sources.files import lines_after, parse_lines

_log = logging.getLogger(__name__)

TRIP_COLUMNS = (
    "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
    "from_station_name", "to_station_id", "to_station_name", "usertype", "gender", "birthyear",
)

# Types of the columns that are not text.
TRIP_TYPES = {
    "trip_id": "bigint", "start_time": "timestamp", "end_time": "timestamp", "bikeid": "int",
    "tripduration": "decimal(16,2)", "from_station_id": "int", "to_station_id": "int", "birthyear": "int",
}


def station_traffic_of(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (origin id, origin name) pair, for
    station ids that have both."""
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures")
    )
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals")
    )
    names = trips.select(
        F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")
    ).distinct()
    return names.join(departures, "station_id").join(arrivals, "station_id").select(
        "station_id", "station_name", "num_departures", "num_arrivals"
    )


def station_traffic_outer(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per station id, keeping stations that have
    only one of the two (0 for the other), named from the station list
    (NULL for ids the list lacks)."""
    trips = read_table(spark, root, "bike_trips")
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures")
    )
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals")
    )
    stations = read_dimension(spark, root, "bike_stations").select(
        F.col("id").alias("station_id"), F.col("name").alias("station_name")
    )
    both = departures.join(arrivals, "station_id", "full").join(stations, "station_id", "left")
    return both.select(
        "station_id",
        "station_name",
        F.coalesce("num_departures", F.lit(0)).alias("num_departures"),
        F.coalesce("num_arrivals", F.lit(0)).alias("num_arrivals"),
    )


def station_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialise station traffic (replacing the previous table)."""
    return replace_table(station_traffic_of(read_table(spark, root, "bike_trips")), "station_traffic", out)


def _cohort(spark: SparkSession, root: str, cond, extreme, name: str, table: str, out: str | None) -> DataFrame:
    trips = read_table(spark, root, "bike_trips").where(F.col("birthyear").isNotNull() & cond)
    # The cohort's extreme birth year is a one-value report; it comes back to
    # the driver and is stamped on every row.
    value = trips.agg(extreme("birthyear")).first()[0]
    rows = trips.select(*TRIP_COLUMNS, F.lit(value).cast("int").alias(name))
    return replace_table(rows, table, out)


def older_riders(spark: SparkSession, root: str, born_by: int = 1945, out: str | None = None) -> DataFrame:
    """Trips by riders born in (0, ``born_by``], with the oldest birth year."""
    cond = (F.col("birthyear") > 0) & (F.col("birthyear") <= born_by)
    return _cohort(spark, root, cond, F.min, "oldest_birthyear", "older_riders", out)


def younger_riders(spark: SparkSession, root: str, born_after: int = 2000, out: str | None = None) -> DataFrame:
    """Trips by riders born after ``born_after``, with the youngest birth year."""
    return _cohort(spark, root, F.col("birthyear") > born_after, F.max, "youngest_birthyear", "younger_riders", out)


def bike_ride_summary_of(trips: DataFrame) -> DataFrame:
    """Rides and reported trip duration (max, min, exact mean) per bike."""
    summary = fact_summary(trips, "tripduration", "bikeid", [F.count(F.lit(1)).alias("rides")])
    return summary.select(
        "bikeid", "rides", "max_tripduration", "min_tripduration",
        F.col("average_tripduration").cast("decimal(20,6)").alias("average_tripduration"),
    )


def bike_ride_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialise rides and trip duration summary per bike."""
    return replace_table(bike_ride_summary_of(read_table(spark, root, "bike_trips")), "bike_ride_summary", out)


def stations_per_city(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialise the number of stations per city."""
    stations = read_dimension(spark, root, "bike_stations")
    counts = stations.groupBy("city").agg(F.count(F.lit(1)).alias("station_count"))
    return replace_table(counts, "stations_per_city", out)


def month_starts(first: str, last: str) -> list[_dt.date]:
    """First days of the months from ``first`` to ``last`` ('YYYY-MM'), inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_months(
    trips: DataFrame, target: str, first: str, last: str, time_col: str = "start_time"
) -> DataFrame:
    """Load the months ``first``..``last`` of ``trips`` into ``target``,
    partitioned by year and month, replacing only those months.

    One job writes every month that has rows (dynamic partition overwrite
    leaves other months alone); a month of the range whose source has
    become empty is cleared by overwriting its partition with no rows.
    Returns a report: rows loaded per month and whether it was cleared.
    """
    spark = trips.sparkSession
    months = month_starts(first, last)
    end = (months[-1].replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    lo = F.lit(months[0].isoformat()).cast("timestamp")
    hi = F.lit(end.isoformat()).cast("timestamp")
    batch = trips.where((F.col(time_col) >= lo) & (F.col(time_col) < hi)).select(
        *trips.columns, F.year(time_col).alias("year"), F.month(time_col).alias("month")
    )
    counts = {(r.year, r.month): r.n for r in batch.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    (
        batch.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(target)
    )
    empty = trips.limit(0)
    report = []
    for d in months:
        n = counts.get((d.year, d.month), 0)
        if n == 0:
            empty.write.mode("overwrite").parquet(f"{target}/year={d.year}/month={d.month}")
        report.append((d.year, d.month, n, n == 0))
    return spark.createDataFrame(report, "year int, month int, rows long, cleared boolean")


def monthly_trip_backfill(
    spark: SparkSession, root: str, first: str = "2025-10", last: str = "2026-03",
    target: str | None = None,
) -> DataFrame:
    """Backfill trips month by month into a month-partitioned table and
    return the loaded table (failing if it has no rows)."""
    target = target or scratch_path(spark, "trips_by_month")
    trips = read_table(spark, root, "bike_trips")
    for month in backfill_months(trips, target, first, last).collect():
        _log.log(logging.WARNING if month.cleared else logging.INFO, "backfill %s", month.asDict())
    table = spark.read.parquet(target).select(*TRIP_COLUMNS, "year", "month")
    raise_on_failure(check_has_rows({"trips_by_month": table}), "backfill row check")
    return table


def stage_trip_files(spark: SparkSession, folder: str, leading_lines: int = 3, out: str | None = None) -> DataFrame:
    """Stage the delimited trip files found at any depth below ``folder``
    into a typed table that replaces the previous one.

    Each file opens with ``leading_lines`` lines without a trip. Every other
    line is one trip as ``sinks.files.delimited_lines`` writes it. The run
    fails when the staged table has no rows.
    """
    trips = parse_lines(lines_after(spark, folder, leading_lines), {c: TRIP_TYPES.get(c, "string") for c in TRIP_COLUMNS})
    table = replace_table(trips, "staging_trips", out)
    raise_on_failure(check_has_rows({"staging_trips": table}), "trip staging row check")
    return table


def relocations_of(trips: DataFrame) -> DataFrame:
    """Per station id: rides that start and end there, and bikes moved away
    and brought in between rides.

    A bike was moved when its next ride starts at another station than the
    one where its last ride ended. Repeated deliveries of a trip count once.
    The trips are shuffled once, by bike; one bike's rides follow one another
    in time, so no bike has more than a small share of them.
    """
    rides = trips.select("trip_id", "bikeid", "start_time", "end_time", "from_station_id", "to_station_id")
    rides = rides.repartition("bikeid").dropDuplicates(["bikeid", "trip_id"])
    in_order = Window.partitionBy("bikeid").orderBy("start_time", "end_time", "trip_id")
    left_at = F.lag("to_station_id").over(in_order)
    rides = rides.select("from_station_id", "to_station_id", left_at.alias("left_at"))
    moved = F.coalesce(F.col("left_at") != F.col("from_station_id"), F.lit(False)).cast("long")

    def entry(station: str, **counts) -> Column:
        names = ("rides_out", "rides_in", "moved_out", "moved_in")
        found = [counts.get(n, F.lit(0)).cast("long").alias(n) for n in names]
        return F.struct(F.col(station).alias("station_id"), *found)

    entries = F.array(
        entry("from_station_id", rides_out=F.lit(1), moved_in=moved),
        entry("to_station_id", rides_in=F.lit(1)),
        entry("left_at", moved_out=moved),
    )
    per_station = rides.select(F.inline(entries)).where(F.col("station_id").isNotNull())
    return per_station.groupBy("station_id").agg(*[F.sum(n).alias(n) for n in per_station.columns[1:]])


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Rides and relocated bikes per station, to see which stations run full
    or empty. Ids that the station list lacks have no name."""
    stations = read_dimension(spark, root, "bike_stations").select(
        F.col("id").alias("station_id"), F.col("name").alias("station_name")
    )
    moves = relocations_of(read_table(spark, root, "bike_trips")).join(stations, "station_id", "left")
    return moves.select("station_id", "station_name", "rides_out", "rides_in", "moved_out", "moved_in")


STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS id, COUNT(*) AS n FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS id, COUNT(*) AS n FROM bike_trips GROUP BY 1),
s AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM bike_trips)
SELECT s.id AS station_id, s.name AS station_name, d.n AS num_departures, a.n AS num_arrivals
FROM s JOIN d ON s.id = d.id JOIN a ON s.id = a.id
"""

# Trip times come back as plain UTC timestamps, as Spark returns them.
_TRIP_COLUMNS_SQL = ", ".join(
    f"CAST({c} AS TIMESTAMP) AS {c}" if c in ("start_time", "end_time") else c for c in TRIP_COLUMNS
)

OLDER_RIDERS_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL}, MIN(birthyear) OVER () AS oldest_birthyear
FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
"""

YOUNGER_RIDERS_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL}, MAX(birthyear) OVER () AS youngest_birthyear
FROM bike_trips WHERE birthyear > 2000
"""

# The exact mean in micro-units, rounded half up, then scaled back.
BIKE_RIDE_SUMMARY_SQL = """
SELECT bikeid, COUNT(*) AS rides, MAX(tripduration) AS max_tripduration,
       MIN(tripduration) AS min_tripduration,
       CAST(CAST((CAST(SUM(tripduration) * 100 AS HUGEINT) * 20000 + COUNT(*)) // (2 * COUNT(*))
                 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6))
         AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

STATIONS_PER_CITY_SQL = "SELECT city, COUNT(*) AS station_count FROM bike_stations GROUP BY city"

MONTHLY_TRIP_BACKFILL_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL}, CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips
WHERE start_time >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

STATION_TRAFFIC_OUTER_SQL = """
WITH d AS (SELECT from_station_id AS id, COUNT(*) AS n FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS id, COUNT(*) AS n FROM bike_trips GROUP BY 1)
SELECT COALESCE(d.id, a.id) AS station_id, s.name AS station_name,
       COALESCE(d.n, 0) AS num_departures, COALESCE(a.n, 0) AS num_arrivals
FROM d FULL OUTER JOIN a ON d.id = a.id
LEFT JOIN bike_stations s ON s.id = COALESCE(d.id, a.id)
"""

BIKE_RELOCATIONS_SQL = """
WITH trips AS (
    SELECT DISTINCT ON (trip_id) trip_id, bikeid, start_time, end_time, from_station_id, to_station_id FROM bike_trips
),
rides AS (
    SELECT from_station_id, to_station_id,
           LAG(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, end_time, trip_id) AS left_at
    FROM trips
),
entries AS (
    SELECT from_station_id AS id, 1 AS o, 0 AS i, 0 AS mo, 0 AS mi FROM rides
    UNION ALL SELECT to_station_id, 0, 1, 0, 0 FROM rides
    UNION ALL SELECT left_at, 0, 0, 1, 0 FROM rides WHERE left_at <> from_station_id
    UNION ALL SELECT from_station_id, 0, 0, 0, 1 FROM rides WHERE left_at <> from_station_id
)
SELECT e.id AS station_id, ANY_VALUE(s.name) AS station_name,
       SUM(o)::BIGINT AS rides_out, SUM(i)::BIGINT AS rides_in, SUM(mo)::BIGINT AS moved_out, SUM(mi)::BIGINT AS moved_in
FROM entries e LEFT JOIN bike_stations s ON s.id = e.id
WHERE e.id IS NOT NULL GROUP BY e.id
"""

STAGED_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS_SQL} FROM bike_trips"
