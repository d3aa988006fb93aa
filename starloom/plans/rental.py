"""Rental-style analytics on the normalized order schema, and its star.

The order tables stand in for a film-rental schema: a line is a payment,
an order a rental, a part a film (title ``p_name``, rating ``p_type``), a
supplier a store and a customer's nation its city. Revenue per line is
``l_extendedprice`` rounded half up to cents.

``sales_star`` turns the normalized tables into a star (date, customer,
item and store dimensions around a sales fact) so that the usual questions
need three joins instead of six; ``star_vs_3nf_reconcile`` shows both give
the same answers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_dimension, read_table
from starloom.functions.time import date_key, load_date
from starloom.functions.values import money
from starloom.operators.keys import dense_keys
from starloom.operators.quality import reconcile
from starloom.operators.ranking import top_k
from starloom.session import scratch_path
from starloom.sinks.files import write_parquet_tables
from starloom.sinks.tables import replace_table


def _revenue():
    return F.sum("amount").cast("decimal(18,2)").alias("revenue")


def _lines(spark, root):
    return read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", money("l_extendedprice").alias("amount")
    )


def _customer_cities(spark, root):
    nations = read_dimension(spark, root, "nation")
    cust = read_table(spark, root, "customer").select("c_custkey", "c_nationkey")
    return cust.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("city")
    )


def _per_order(spark, root) -> DataFrame:
    """Line revenue summed per order key (map-side), so joins to orders
    move one row per order instead of one per line."""
    return _lines(spark, root).groupBy("l_orderkey").agg(F.sum("amount").alias("amount"))


def revenue_top_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest revenue. Lines are summed per part
    before the part join."""
    parts = read_table(spark, root, "part").select("p_partkey", F.col("p_name").alias("title"))
    per_part = _lines(spark, root).groupBy("l_partkey").agg(F.sum("amount").alias("amount"))
    lines = per_part.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    per_title = lines.groupBy("title").agg(_revenue())
    return top_k(per_title, [F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last()], k)


def revenue_top_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customer cities with the highest revenue."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    lines = _per_order(spark, root).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    per_customer = lines.groupBy("o_custkey").agg(F.sum("amount").alias("amount"))
    lines = per_customer.join(_customer_cities(spark, root), F.col("o_custkey") == F.col("c_custkey"))
    per_city = lines.groupBy("city").agg(_revenue())
    return top_k(per_city, [F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_last()], k)


def revenue_top_months(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Revenue per calendar month (across years), highest first."""
    orders = (
        read_table(spark, root, "orders")
        .select("o_orderkey", "o_orderdate")
        .where(F.col("o_orderdate").isNotNull())
    )
    lines = _per_order(spark, root).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    per_month = lines.groupBy(F.month("o_orderdate").alias("month")).agg(_revenue())
    return top_k(per_month, [F.col("revenue").desc_nulls_last(), F.col("month").asc()], k)


def revenue_by_title_city_month(spark: SparkSession, root: str, require_supplier: bool = False) -> DataFrame:
    """Revenue per (title, city, month) from the normalized tables."""
    orders = (
        read_table(spark, root, "orders")
        .select("o_orderkey", "o_custkey", "o_orderdate")
        .where(F.col("o_orderdate").isNotNull())
    )
    parts = read_table(spark, root, "part").select("p_partkey", F.col("p_name").alias("title"))
    lines = _lines(spark, root)
    if require_supplier:
        sup = read_table(spark, root, "supplier").select("s_suppkey")
        lines = lines.join(sup, F.col("l_suppkey") == F.col("s_suppkey"), "left_semi")
    # Customers join the orders, which are fewer and narrower than the lines.
    orders = orders.join(_customer_cities(spark, root), F.col("o_custkey") == F.col("c_custkey"))
    lines = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    lines = lines.select("l_partkey", "city", F.month("o_orderdate").alias("month"), "amount")
    lines = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    return lines.groupBy("title", "city", "month").agg(_revenue())


def revenue_top_title_city_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` (title, city, month) groups with the highest revenue."""
    groups = revenue_by_title_city_month(spark, root)
    return top_k(
        groups,
        [
            F.col("revenue").desc_nulls_last(),
            F.col("title").asc_nulls_last(),
            F.col("city").asc_nulls_last(),
            F.col("month").asc_nulls_last(),
        ],
        k,
    )


def build_sales_star(
    spark: SparkSession, root: str, out: str, as_of: _dt.date | str | None = None
) -> dict[str, DataFrame]:
    """Write the sales star under ``out`` and return its five stored tables.

    Dimensions: ``date`` (one row per order date: key, year, quarter, month,
    day, ISO week, weekend flag), ``customer`` and ``store`` (with nation and
    region names), ``item`` (film title and rating). Surrogate keys number
    the natural keys densely in ascending order. Validity dates are both the
    load date; no history is kept.
    """
    loaded = load_date(as_of)
    nations = read_dimension(spark, root, "nation")
    regions = read_dimension(spark, root, "region")
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region")
    )

    customers = read_table(spark, root, "customer")
    cust_keys = dense_keys(customers, "c_custkey", "customer_key")
    customer_dim = (
        customers.join(cust_keys, "c_custkey")
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select(
            "customer_key", "c_custkey", F.col("c_name").alias("name"),
            F.col("n_nationkey").alias("nation_key"), "nation", "region",
            loaded.alias("start_date"), loaded.alias("end_date"),
        )
    )
    suppliers = read_table(spark, root, "supplier")
    store_keys = dense_keys(suppliers, "s_suppkey", "store_key")
    store_dim = (
        suppliers.join(store_keys, "s_suppkey")
        .join(places, F.col("s_nationkey") == F.col("n_nationkey"), "left")
        .select(
            "store_key", "s_suppkey", F.col("s_name").alias("name"), "nation", "region",
            loaded.alias("start_date"), loaded.alias("end_date"),
        )
    )
    parts = read_table(spark, root, "part")
    item_keys = dense_keys(parts, "p_partkey", "item_key")
    item_dim = parts.join(item_keys, "p_partkey").select(
        "item_key", "p_partkey", F.col("p_name").alias("title"), F.col("p_type").alias("rating")
    )

    orders = (
        read_table(spark, root, "orders")
        .select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("order_date"))
        .where(F.col("order_date").isNotNull())
    )
    # Natural keys are swapped for surrogate keys with plain equi-joins. The
    # key tables are unique on the natural key; a customer, part or store
    # that holds many lines makes a skewed partition, which adaptive
    # execution splits across tasks (replicating the one matching key row),
    # so no extra pass over the fact is needed to find hot keys.
    fact = (
        read_table(spark, root, "lineitem")
        .select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
        .join(orders.join(cust_keys, F.col("o_custkey") == F.col("c_custkey")), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(item_keys, F.col("l_partkey") == F.col("p_partkey"))
        .join(store_keys, F.col("l_suppkey") == F.col("s_suppkey"))
        .select(
            F.monotonically_increasing_id().alias("sales_key"),
            date_key("order_date").alias("date_key"),
            "customer_key",
            "item_key",
            "store_key",
            money("l_extendedprice").alias("sales_amount"),
        )
    )
    date_dim = (
        orders.select("order_date")
        .distinct()
        .select(
            date_key("order_date").alias("date_key"),
            F.col("order_date").alias("date"),
            F.year("order_date").cast("short").alias("year"),
            F.quarter("order_date").cast("short").alias("quarter"),
            F.month("order_date").cast("short").alias("month"),
            F.dayofmonth("order_date").cast("short").alias("day"),
            F.weekofyear("order_date").cast("short").alias("week"),
            F.dayofweek("order_date").isin(1, 7).alias("is_weekend"),
        )
    )
    tables = {
        "dim_date": date_dim,
        "dim_customer": customer_dim,
        "dim_item": item_dim,
        "dim_store": store_dim,
        "fact_sales": fact,
    }
    return write_parquet_tables(spark, tables, out)


def sales_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the sales star and return its stored fact table."""
    out = out or scratch_path(spark, "sales_star")
    return build_sales_star(spark, root, out)["fact_sales"]


def star_revenue_by_title_city_month(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue per (title, city, month) from the star: three joins."""
    fact = star["fact_sales"]
    items = star["dim_item"].select("item_key", "title")
    # A customer whose nation is unknown has no city: like the inner join
    # of the normalized form, those lines drop out.
    custs = star["dim_customer"].where(F.col("nation_key").isNotNull()).select(
        "customer_key", F.col("nation").alias("city")
    )
    dates = star["dim_date"].select("date_key", F.col("month").cast("int").alias("month"))
    return (
        fact.join(items, "item_key")
        .join(custs, "customer_key")
        .join(dates, "date_key")
        .groupBy("title", "city", "month")
        .agg(F.sum("sales_amount").cast("decimal(18,2)").alias("revenue"))
    )


def star_vs_3nf_reconcile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows on which revenue per (title, city, month) differs between the
    normalized schema and the sales star; empty when the star is right."""
    out = out or scratch_path(spark, "sales_star")
    star = build_sales_star(spark, root, out)
    normalized = revenue_by_title_city_month(spark, root, require_supplier=True)
    from_star = star_revenue_by_title_city_month(star)
    cols = ["title", "city", "month", "revenue"]
    return reconcile(normalized.select(*cols), from_star.select(*cols), "only_normalized", "only_star")


def denormalized_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with date, customer, nation, region and part name."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    cust = read_table(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey")
    nations = read_dimension(spark, root, "nation")
    regions = read_dimension(spark, root, "region")
    parts = read_table(spark, root, "part").select("p_partkey", "p_name")
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice")
    placed = (
        orders.join(cust, F.col("o_custkey") == F.col("c_custkey"))
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    )
    return (
        lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .select(
            F.col("l_orderkey").alias("order_key"),
            F.to_date("o_orderdate").alias("order_date"),
            F.col("c_name").alias("customer_name"),
            F.col("n_name").alias("nation_name"),
            F.col("r_name").alias("region_name"),
            F.col("p_name").alias("part_name"),
            F.col("l_extendedprice").alias("extended_price"),
        )
    )


def denormalized_order_view(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialise the wide order-line table (replacing any previous one) so
    order-line questions need no joins; returns the stored table."""
    return replace_table(denormalized_order_lines(spark, root), "denormalized_order_view", out)


_REVENUE_LINES_SQL = "CAST(l.l_extendedprice AS DECIMAL(18,2))"

REVENUE_TOP_TITLES_SQL = f"""
SELECT p.p_name AS title, CAST(SUM({_REVENUE_LINES_SQL}) AS DECIMAL(18,2)) AS revenue
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY p.p_name ORDER BY revenue DESC NULLS LAST, title ASC NULLS LAST LIMIT 10
"""

REVENUE_TOP_CITIES_SQL = f"""
SELECT n.n_name AS city, CAST(SUM({_REVENUE_LINES_SQL}) AS DECIMAL(18,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name ORDER BY revenue DESC NULLS LAST, city ASC NULLS LAST LIMIT 10
"""

REVENUE_TOP_MONTHS_SQL = f"""
SELECT CAST(month(o.o_orderdate) AS INTEGER) AS month,
       CAST(SUM({_REVENUE_LINES_SQL}) AS DECIMAL(18,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, month ASC LIMIT 10
"""

_TITLE_CITY_MONTH_SQL = f"""
SELECT p.p_name AS title, n.n_name AS city, CAST(month(o.o_orderdate) AS INTEGER) AS month,
       CAST(SUM({_REVENUE_LINES_SQL}) AS DECIMAL(18,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey AND o.o_orderdate IS NOT NULL
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN part p ON l.l_partkey = p.p_partkey
{{extra}}
GROUP BY 1, 2, 3
"""

REVENUE_TOP_TITLE_CITY_MONTH_SQL = (
    _TITLE_CITY_MONTH_SQL.format(extra="")
    + " ORDER BY revenue DESC NULLS LAST, title ASC NULLS LAST, city ASC NULLS LAST,"
    " month ASC NULLS LAST LIMIT 10"
)

STAR_VS_3NF_RECONCILE_SQL = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS title,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS DECIMAL(18,2)) AS revenue
WHERE false
"""

DENORMALIZED_ORDER_VIEW_SQL = """
SELECT l.l_orderkey AS order_key, CAST(o.o_orderdate AS DATE) AS order_date,
       c.c_name AS customer_name, n.n_name AS nation_name, r.r_name AS region_name,
       p.p_name AS part_name, l.l_extendedprice AS extended_price
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
JOIN part p ON l.l_partkey = p.p_partkey
"""
