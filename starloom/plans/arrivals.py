"""The border-arrivals star: code dimensions, a typed fact, validation.

Arrival records arrive with every number as a double and codes as text.
The fact gets integer codes, real dates (day counts since 1960-01-01) and
date parts for partitioning. The star keeps only facts whose six foreign
keys exist in their dimensions, writes seven Parquet tables, reads them
back and checks them.

The dimensions are fixed-size code lists, so the key checks are broadcast
semi-joins: the fact is never shuffled for them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_dimension, read_table
from starloom.functions.time import from_day_offset
from starloom.functions.values import safe_divide, whole_number
from starloom.operators.joins import semi_join_all
from starloom.operators.quality import check_foreign_keys, check_has_rows
from starloom.session import scratch_path, table_location
from starloom.sinks.files import write_parquet_tables, write_partitioned

_log = logging.getLogger(__name__)

AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")

FACT_COLUMNS = (
    "cic_id", "cod_port", "cod_state", "visapost", "matflag", "dtaddto", "gender", "airline",
    "admnum", "fltno", "visatype", "cod_visa", "cod_mode", "cod_country_origin",
    "cod_country_cit", "year", "month", "bird_year", "age", "counter", "arrival_date",
    "departure_date", "arrival_year", "arrival_month", "arrival_day",
)


def airport_dimension_of(airports: DataFrame) -> DataFrame:
    """US large, medium and small airports; region as the state code, the
    elevation as a float (NULL when missing or not a number)."""
    kept = airports.where((F.col("iso_country") == "US") & F.col("type").isin(list(AIRPORT_TYPES)))
    return kept.select(
        *[
            F.substring("iso_region", 4, 2).alias(c) if c == "iso_region"
            else F.col("elevation_ft").try_cast("float").alias(c) if c == "elevation_ft"
            else F.col(c)
            for c in airports.columns
        ]
    )


def airport_dimension(spark: SparkSession, root: str) -> DataFrame:
    """US large, medium and small airports with state code and float elevation."""
    return airport_dimension_of(read_dimension(spark, root, "airport_codes"))


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Country codes as ``cod_country`` with names unchanged."""
    return read_dimension(spark, root, "country_codes").select(
        F.col("code").alias("cod_country"), "country_name"
    )


def visa_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Visa categories as ``cod_visa`` and ``visa``."""
    return read_dimension(spark, root, "visa_codes").select(F.col("visa_code").alias("cod_visa"), "visa")


def mode_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Travel modes with integer codes ('1.0' becomes 1)."""
    return read_dimension(spark, root, "travel_modes").select(
        whole_number("cod_mode").alias("cod_mode"), "mode_name"
    )


def airline_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Airlines with an IATA code (empty and '-' count as codes) and a real id."""
    airlines = read_dimension(spark, root, "airlines")
    kept = airlines.where(F.col("IATA").isNotNull() & (F.col("Airline_ID") > 1))
    return kept.drop("Alias")


def demographics_states(spark: SparkSession, root: str) -> DataFrame:
    """City demographics rows, the dimension that state codes are checked against."""
    return read_dimension(spark, root, "city_demographics")


def arrivals_fact_of(arrivals: DataFrame) -> DataFrame:
    """Typed, renamed arrivals with dates and arrival date parts."""
    arrival = from_day_offset("arrdate")
    typed = arrivals.select(
        whole_number("cicid").alias("cic_id"),
        F.col("i94port").alias("cod_port"),
        F.col("i94addr").alias("cod_state"),
        "visapost", "matflag", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype",
        whole_number("i94visa").alias("cod_visa"),
        whole_number("i94mode").alias("cod_mode"),
        whole_number("i94res").alias("cod_country_origin"),
        whole_number("i94cit").alias("cod_country_cit"),
        whole_number("i94yr").alias("year"),
        whole_number("i94mon").alias("month"),
        whole_number("biryear").alias("bird_year"),
        whole_number("i94bir").alias("age"),
        whole_number("count").alias("counter"),
        arrival.alias("arrival_date"),
        from_day_offset("depdate").alias("departure_date"),
    )
    return typed.select(
        "*",
        F.year("arrival_date").alias("arrival_year"),
        F.month("arrival_date").alias("arrival_month"),
        F.dayofmonth("arrival_date").alias("arrival_day"),
    )


def arrivals_fact(spark: SparkSession, root: str) -> DataFrame:
    """Typed, renamed arrivals with dates and arrival date parts."""
    return arrivals_fact_of(read_table(spark, root, "arrivals"))


def dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six dimensions of the arrivals star, by table name."""
    return {
        "dim_demographics": demographics_states(spark, root),
        "dim_airport": airport_dimension(spark, root),
        "dim_airline": airline_dimension(spark, root),
        "dim_country": country_dimension(spark, root),
        "dim_visa": visa_dimension(spark, root),
        "dim_mode": mode_dimension(spark, root),
    }


def key_checks(dims: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame, object]]:
    """(relationship, fact column, dimension, dimension key) for the six keys."""
    return [
        ("state", "cod_state", dims["dim_demographics"], F.col("state_code")),
        ("port", "cod_port", dims["dim_airport"], F.col("local_code")),
        ("airline", "airline", dims["dim_airline"], F.col("IATA")),
        ("country_origin", "cod_country_origin", dims["dim_country"], whole_number("cod_country")),
        ("visa", "cod_visa", dims["dim_visa"], whole_number("cod_visa")),
        ("mode", "cod_mode", dims["dim_mode"], F.col("cod_mode")),
    ]


def build_arrivals_star(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Filter the fact by its six keys, write the six dimensions and the
    fact (partitioned by arrival year, month and day), read all seven back
    and validate them. Returns the stored tables and a ``report`` of every
    check, passed or failed."""
    dims = dimensions(spark, root)
    fact = semi_join_all(
        arrivals_fact(spark, root), [(fk, dim, key) for _, fk, dim, key in key_checks(dims)]
    )
    stored = write_parquet_tables(spark, dims, out)
    write_partitioned(fact, f"{out}/fact_arrivals", ["arrival_year", "arrival_month", "arrival_day"])
    # With the known schema an empty fact reads back as a table, and fails its check.
    stored["fact_arrivals"] = spark.read.schema(fact.schema).parquet(f"{out}/fact_arrivals")
    stored["fact_arrivals"] = stored["fact_arrivals"].select(*FACT_COLUMNS)
    rows = check_has_rows(stored).select(
        F.concat(F.lit("has_rows:"), "table_name").alias("check"), "passed"
    )
    keys = check_foreign_keys(
        stored["fact_arrivals"],
        [(n, fk, stored[d], k) for (n, fk, _, k), d in zip(key_checks(dims), dims)],
    ).select(F.concat(F.lit("foreign_key:"), "relationship").alias("check"), "passed")
    # Thirteen one-row checks: the report is small and comes back to the
    # driver, where each check is logged as passed or failed.
    report = rows.unionByName(keys).collect()
    for r in report:
        level = logging.INFO if r["passed"] else logging.WARNING
        _log.log(level, "arrivals star check %s: %s", r["check"], "passed" if r["passed"] else "FAILED")
    stored["report"] = spark.createDataFrame(report, "check string, passed boolean")
    return stored


def arrivals_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and validate the arrivals star; returns the stored fact."""
    out = out or table_location(spark, "arrivals_star")
    return build_arrivals_star(spark, root, out)["fact_arrivals"]


def arrivals_star_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the arrivals star and return its validation report: one row per
    row-count and foreign-key check, passed or failed."""
    out = out or scratch_path(spark, "arrivals_star")
    return build_arrivals_star(spark, root, out)["report"]


def arrivals_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan keys of the unfiltered typed fact against the six dimensions."""
    dims = dimensions(spark, root)
    return check_foreign_keys(arrivals_fact(spark, root), key_checks(dims))


def arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state and month beside the state's people.

    Arrivals are counted before they meet the states. A city has a row for
    each race with its own figures repeated, so it is counted once.
    """
    month = F.trunc(from_day_offset("arrdate"), "month")
    arrivals = read_table(spark, root, "arrivals").groupBy(F.col("i94addr").alias("state_code"), month.alias("arrival_month"))
    cities = read_dimension(spark, root, "city_demographics").groupBy("city", "state_code").agg(
        F.max(F.col("total_population").try_cast("bigint")).alias("population"),
        F.max(F.col("foreign_born").try_cast("bigint")).alias("foreign_born"),
    )
    states = cities.groupBy("state_code").agg(F.sum("population").alias("population"), F.sum("foreign_born").alias("foreign_born"))
    return arrivals.agg(F.count("*").alias("arrivals")).join(F.broadcast(states), "state_code").withColumn(
        "arrivals_per_1000", safe_divide(1000 * F.col("arrivals"), F.col("population")).cast("double")
    )


ARRIVALS_BY_STATE_SQL = """
WITH c AS (
  SELECT city, state_code, MAX(TRY_CAST(total_population AS BIGINT)) AS p, MAX(TRY_CAST(foreign_born AS BIGINT)) AS f
  FROM city_demographics GROUP BY 1, 2),
s AS (SELECT state_code, CAST(SUM(p) AS BIGINT) AS population, CAST(SUM(f) AS BIGINT) AS foreign_born FROM c GROUP BY 1),
a AS (
  SELECT i94addr AS state_code, CAST(date_trunc('month', DATE '1960-01-01' + CAST(arrdate AS INTEGER)) AS DATE) AS arrival_month,
         COUNT(*) AS arrivals
  FROM arrivals GROUP BY 1, 2)
SELECT state_code, arrival_month, arrivals, population, foreign_born,
       1000 * arrivals / CAST(NULLIF(population, 0) AS DOUBLE) AS arrivals_per_1000
FROM a JOIN s USING (state_code)
"""

AIRPORT_DIMENSION_SQL = """
SELECT ident, type, name, TRY_CAST(elevation_ft AS FLOAT) AS elevation_ft, continent, iso_country,
       substring(iso_region, 4, 2) AS iso_region, municipality, gps_code, iata_code, local_code,
       coordinates
FROM airport_codes
WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport', 'small_airport')
"""

COUNTRY_DIMENSION_SQL = "SELECT code AS cod_country, country_name FROM country_codes"

VISA_DIMENSION_SQL = "SELECT visa_code AS cod_visa, visa FROM visa_codes"

MODE_DIMENSION_SQL = """
SELECT CAST(trunc(TRY_CAST(cod_mode AS DOUBLE)) AS INTEGER) AS cod_mode, mode_name FROM travel_modes
"""

AIRLINE_DIMENSION_SQL = """
SELECT Airline_ID, Name, IATA, ICAO, Callsign, Country, Active FROM airlines
WHERE IATA IS NOT NULL AND Airline_ID > 1
"""


def _int_sql(c: str) -> str:
    return f"CAST(trunc({c}) AS INTEGER)"


ARRIVALS_FACT_SQL = f"""
SELECT {_int_sql('cicid')} AS cic_id, i94port AS cod_port, i94addr AS cod_state, visapost, matflag,
       dtaddto, gender, airline, admnum, fltno, visatype, {_int_sql('i94visa')} AS cod_visa,
       {_int_sql('i94mode')} AS cod_mode, {_int_sql('i94res')} AS cod_country_origin,
       {_int_sql('i94cit')} AS cod_country_cit, {_int_sql('i94yr')} AS year,
       {_int_sql('i94mon')} AS month, {_int_sql('biryear')} AS bird_year, {_int_sql('i94bir')} AS age,
       {_int_sql('count')} AS counter,
       CAST(DATE '1960-01-01' + {_int_sql('arrdate')} AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + {_int_sql('depdate')} AS DATE) AS departure_date,
       CAST(year(DATE '1960-01-01' + {_int_sql('arrdate')}) AS INTEGER) AS arrival_year,
       CAST(month(DATE '1960-01-01' + {_int_sql('arrdate')}) AS INTEGER) AS arrival_month,
       CAST(day(DATE '1960-01-01' + {_int_sql('arrdate')}) AS INTEGER) AS arrival_day
FROM arrivals
"""

_KEYS_SQL = {
    "state": ("cod_state", "SELECT state_code AS k FROM city_demographics"),
    "port": ("cod_port", """SELECT local_code AS k FROM airport_codes WHERE iso_country = 'US'
              AND type IN ('large_airport', 'medium_airport', 'small_airport')"""),
    "airline": ("airline", "SELECT IATA AS k FROM airlines WHERE IATA IS NOT NULL AND Airline_ID > 1"),
    "country_origin": ("cod_country_origin",
                       "SELECT CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS k FROM country_codes"),
    "visa": ("cod_visa", "SELECT CAST(trunc(TRY_CAST(visa_code AS DOUBLE)) AS INTEGER) AS k FROM visa_codes"),
    "mode": ("cod_mode", "SELECT CAST(trunc(TRY_CAST(cod_mode AS DOUBLE)) AS INTEGER) AS k FROM travel_modes"),
}

ARRIVALS_STAR_SQL = f"""
SELECT * FROM ({ARRIVALS_FACT_SQL}) f
WHERE {" AND ".join(f"{fk} IN ({sql})" for fk, sql in _KEYS_SQL.values())}
"""

ARRIVALS_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relationship, COUNT(*) AS orphan_keys,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS orphan_rows, COALESCE(SUM(n), 0) = 0 AS passed
FROM (SELECT {fk} AS v, COUNT(*) AS n FROM ({ARRIVALS_FACT_SQL}) f
      WHERE {fk} IS NULL OR {fk} NOT IN (SELECT k FROM ({sql}) d WHERE k IS NOT NULL)
      GROUP BY {fk})"""
    for name, (fk, sql) in _KEYS_SQL.items()
)

_DIM_SQL = {
    "dim_demographics": "SELECT * FROM city_demographics",
    "dim_airport": AIRPORT_DIMENSION_SQL,
    "dim_airline": AIRLINE_DIMENSION_SQL,
    "dim_country": COUNTRY_DIMENSION_SQL,
    "dim_visa": VISA_DIMENSION_SQL,
    "dim_mode": MODE_DIMENSION_SQL,
}

ARRIVALS_STAR_CHECKS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'has_rows:{name}' AS \"check\", COUNT(*) > 0 AS passed FROM ({sql}) t"
     for name, sql in {**_DIM_SQL, "fact_arrivals": ARRIVALS_STAR_SQL}.items()]
    + [f"""SELECT 'foreign_key:{name}', COUNT(*) FILTER (WHERE {fk} IS NULL
              OR {fk} NOT IN (SELECT k FROM ({sql}) d WHERE k IS NOT NULL)) = 0
       FROM ({ARRIVALS_STAR_SQL}) f"""
       for name, (fk, sql) in _KEYS_SQL.items()]
)
