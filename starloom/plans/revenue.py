"""Revenue cubes over the order star.

Lines are the fact; orders give the date, suppliers and their nations (and
regions) the store location, parts the film rating. Line revenue is
``l_extendedprice`` rounded half up to cents, summed as decimals so that
totals are exact.

All cube variants share one joined fact (``revenue_facts``); the cube and
grouping-set forms aggregate every grouping in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_dimension, read_table
from starloom.functions.values import money
from starloom.operators import olap


def revenue_sum(col: str = "amount") -> Column:
    return F.sum(col).cast("decimal(18,2)").alias("revenue")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", money("l_extendedprice").alias("amount")
    )


def _supplier_nations(spark: SparkSession, root: str, with_region: bool = False) -> DataFrame:
    nations = read_dimension(spark, root, "nation")
    sup = read_table(spark, root, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    out = sup.join(nations, sup.s_nationkey == nations.n_nationkey)
    if with_region:
        regions = read_dimension(spark, root, "region")
        out = out.join(regions, out.n_regionkey == regions.r_regionkey)
    return out


def revenue_cube_facts(spark: SparkSession, root: str, with_region: bool = False) -> DataFrame:
    """Revenue per (order month, supplier nation), one row per (month,
    supplier) summed before the supplier join; ``with_region`` adds the
    nation's region.

    Summing lines per (month, supplier) first means the join to suppliers
    (which grow with the data and are shuffled when too large to broadcast)
    moves partial sums, not every line; the nation is a function of the
    supplier, so the cube over these rows equals the cube over lines.
    """
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_orderdate")
    lines = _lines(spark, root).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    per_supplier = lines.groupBy(F.month("o_orderdate").alias("month"), "l_suppkey").agg(
        F.sum("amount").alias("amount")
    )
    joined = per_supplier.join(
        _supplier_nations(spark, root, with_region), F.col("l_suppkey") == F.col("s_suppkey")
    )
    region = [F.col("r_name").alias("region")] if with_region else []
    return joined.select("month", F.col("n_name").alias("nation"), *region, "amount")


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by order month and supplier nation with every subtotal and the
    grand total; ``grouping_id`` = 2 x (month summed away) + (nation summed
    away)."""
    facts = revenue_cube_facts(spark, root)
    return olap.cube(facts, ["month", "nation"], [revenue_sum()]).select(
        "month", "nation", "grouping_id", "revenue"
    )


def revenue_cube_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by order month and supplier region and nation, with every
    subtotal that keeps a nation under its region; ``grouping_id`` = 4 x
    (region summed away) + 2 x (nation) + (month)."""
    facts = revenue_cube_facts(spark, root, with_region=True)
    places = [[], ["region"], ["region", "nation"]]
    sets = [place + month for place in places for month in ([], ["month"])]
    revenue = F.sum("amount").cast("decimal(38,2)").alias("revenue")
    return olap.grouping_sets(facts, sets, ["region", "nation", "month"], [revenue]).select(
        "region", "nation", "month", "grouping_id", "revenue"
    )


def revenue_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Total, by month, by nation and by both, in one pass."""
    facts = revenue_cube_facts(spark, root)
    sets = [[], ["month"], ["nation"], ["month", "nation"]]
    return olap.grouping_sets(facts, sets, ["month", "nation"], [revenue_sum()]).select(
        "month", "nation", "grouping_id", "revenue"
    )


def revenue_union_of_groupings(spark: SparkSession, root: str) -> DataFrame:
    """The cube's cells as four group-bys unioned (four passes); kept to
    show the one-pass forms give the same rows."""
    facts = revenue_cube_facts(spark, root)
    sets = [[], ["month"], ["nation"], ["month", "nation"]]
    return olap.union_of_groupings(facts, sets, ["month", "nation"], [revenue_sum()]).select(
        "month", "nation", "grouping_id", "revenue"
    )


def rental_facts(
    spark: SparkSession, root: str, location: str = "city"
) -> DataFrame:
    """Lines of dated orders with day of month, film rating (``p_type``) and a
    store location: ``city`` (supplier nation), ``country`` (its region) or
    ``district`` (the supplier itself)."""
    orders = (
        read_table(spark, root, "orders")
        .select("o_orderkey", "o_orderdate")
        .where(F.col("o_orderdate").isNotNull())
    )
    parts = read_table(spark, root, "part").select("p_partkey", "p_type")
    lines = _lines(spark, root).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    lines = lines.select("l_partkey", "l_suppkey", F.dayofmonth("o_orderdate").alias("day"), "amount")
    # Not pre-summed per (day, part, supplier): those combinations grow with
    # the data as fast as the lines do, so it would add a shuffle without
    # reducing rows. A heavy part or supplier is a skewed join partition,
    # which adaptive execution splits.
    lines = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    if location == "district":
        stores = read_table(spark, root, "supplier").select(
            "s_suppkey", F.col("s_name").alias("district")
        )
    elif location == "country":
        stores = _supplier_nations(spark, root, with_region=True).select(
            "s_suppkey", F.col("r_name").alias("country")
        )
    else:
        stores = _supplier_nations(spark, root).select(
            "s_suppkey", F.col("n_name").alias("city")
        )
    lines = lines.join(stores, F.col("l_suppkey") == F.col("s_suppkey"))
    return lines.select("day", F.col("p_type").alias("rating"), location, "amount")


def revenue_cells(spark: SparkSession, root: str) -> DataFrame:
    """Base cube: revenue by day of month, rating and store city."""
    return olap.olap_cells(rental_facts(spark, root), ["day", "rating", "city"], [revenue_sum()])


def revenue_slice(spark: SparkSession, root: str, rating: str = "PROMO") -> DataFrame:
    """The base cube for one rating; the rating column stays."""
    return olap.olap_slice(
        rental_facts(spark, root), "rating", rating, ["day", "rating", "city"], [revenue_sum()]
    )


def revenue_dice(
    spark: SparkSession,
    root: str,
    ratings: Sequence[str] = ("PROMO", "STANDARD"),
    cities: Sequence[str] = ("NATION_1", "NATION_2"),
    days: Sequence[int] = (1, 15, 30),
) -> DataFrame:
    """The base cube restricted to lists of ratings, cities and days."""
    return olap.olap_dice(
        rental_facts(spark, root),
        {"rating": ratings, "city": cities, "day": days},
        ["day", "rating", "city"],
        [revenue_sum()],
    )


def revenue_roll_up(spark: SparkSession, root: str) -> DataFrame:
    """Regroup from store city to store country (the nation's region)."""
    return olap.olap_cells(
        rental_facts(spark, root, "country"), ["day", "rating", "country"], [revenue_sum()]
    )


def revenue_drill_down(spark: SparkSession, root: str) -> DataFrame:
    """Regroup from store city down to the individual store."""
    return olap.olap_cells(
        rental_facts(spark, root, "district"), ["day", "rating", "district"], [revenue_sum()]
    )


_CUBE_FACTS_SQL = """
    SELECT CAST(month(o.o_orderdate) AS INTEGER) AS month, n.n_name AS nation,
           CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN supplier s ON l.l_suppkey = s.s_suppkey
    JOIN nation n ON s.s_nationkey = n.n_nationkey
"""

REVENUE_CUBE_SQL = f"""
SELECT month, nation, CAST(GROUPING(month, nation) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_CUBE_FACTS_SQL}) f
GROUP BY CUBE (month, nation)
"""

REVENUE_GROUPING_SETS_SQL = f"""
SELECT month, nation, CAST(GROUPING(month, nation) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_CUBE_FACTS_SQL}) f
GROUP BY GROUPING SETS ((), (month), (nation), (month, nation))
"""


def _rental_facts_sql(location_sql: str, location_join: str) -> str:
    return f"""
    SELECT CAST(dayofmonth(o.o_orderdate) AS INTEGER) AS day, p.p_type AS rating,
           {location_sql}, CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey AND o.o_orderdate IS NOT NULL
    JOIN part p ON l.l_partkey = p.p_partkey
    JOIN supplier s ON l.l_suppkey = s.s_suppkey
    {location_join}
    """


_CITY_FACTS_SQL = _rental_facts_sql(
    "n.n_name AS city", "JOIN nation n ON s.s_nationkey = n.n_nationkey"
)

REVENUE_CELLS_SQL = f"""
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_CITY_FACTS_SQL}) f GROUP BY day, rating, city
"""

REVENUE_SLICE_SQL = f"""
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_CITY_FACTS_SQL}) f WHERE rating = 'PROMO' GROUP BY day, rating, city
"""

REVENUE_DICE_SQL = f"""
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_CITY_FACTS_SQL}) f
WHERE rating IN ('PROMO', 'STANDARD') AND city IN ('NATION_1', 'NATION_2')
  AND day IN (1, 15, 30)
GROUP BY day, rating, city
"""

REVENUE_ROLL_UP_SQL = f"""
SELECT day, rating, country, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_rental_facts_sql(
    "r.r_name AS country",
    "JOIN nation n ON s.s_nationkey = n.n_nationkey "
    "JOIN region r ON n.n_regionkey = r.r_regionkey")}) f
GROUP BY day, rating, country
"""

REVENUE_DRILL_DOWN_SQL = f"""
SELECT day, rating, district, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_rental_facts_sql("s.s_name AS district", "")}) f
GROUP BY day, rating, district
"""

REVENUE_CUBE_BY_REGION_SQL = """
SELECT r_name AS region, n_name AS nation, CAST(month(o_orderdate) AS INTEGER) AS month,
       CAST(GROUPING(r_name, n_name, month(o_orderdate)) AS INTEGER) AS grouping_id,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY GROUPING SETS ((), (month(o_orderdate)), (r_name), (r_name, month(o_orderdate)),
                        (r_name, n_name), (r_name, n_name, month(o_orderdate)))
HAVING COUNT(*) > 0
"""
