"""Star-benchmark style queries and the co-located storage layout.

The order tables stand in for the benchmark star: ``lineitem`` joined to
``orders`` is ``lineorder``, a city is a nation, a part category is
``p_type``. ``discount`` is ``l_discount`` x 100 rounded half up to an
integer.

``store_ssb_layout`` writes the fact and its largest dimension (part)
bucketed on the part key, the fact sorted by order date within buckets, so
their join runs without a shuffle; the small dimensions are broadcast when
queried.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_dimension, read_table
from starloom.functions.values import money
from starloom.session import scratch_path, table_location
from starloom.sinks.files import run_writes
from starloom.sinks.tables import write_distributed


#: Lines in a bucket of the stored fact, and buckets it has at least.
BUCKET_LINES = 4_000_000
LEAST_BUCKETS = 16


def _discount() -> Column:
    return F.round(F.col("l_discount") * 100).cast("int")


def _in_period(col: str, start: str, end: str) -> Column:
    """A half-open range on a timestamp column; unlike ``year(c) = n`` it
    reaches the Parquet scan as pushed filters."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def _discount_revenue() -> Column:
    return money("l_extendedprice") * F.col("discount")


def _net_revenue() -> Column:
    """l_extendedprice x (100 - discount) / 100, in exact decimals, rounded
    half up to cents."""
    price = F.col("l_extendedprice").cast("decimal(24,6)")
    return (price * (F.lit(100) - F.col("discount")) / F.lit(100)).cast("decimal(18,2)")


def ssb_one_dim(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    """Discount revenue for one order year, discount 1-3, quantity under 24."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_orderdate").where(
        _in_period("o_orderdate", f"{year}-01-01", f"{year + 1}-01-01")
    )
    lines = (
        read_table(spark, root, "lineitem")
        .select("l_orderkey", "l_extendedprice", "l_discount", "l_quantity")
        .where(F.col("l_quantity") < 24)
        .withColumn("discount", _discount())
        .where(F.col("discount").between(1, 3))
    )
    # Summed per order before the join: the orders join moves one row per
    # order.
    per_order = lines.groupBy("l_orderkey").agg(F.sum(_discount_revenue()).alias("part"))
    kept = per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return kept.agg(F.sum("part").cast("decimal(38,2)").alias("revenue"))


def ssb_two_dim(
    spark: SparkSession, root: str, category: str = "PROMO", region: str = "AMERICA"
) -> DataFrame:
    """Net revenue by order year and brand for one part category and one
    supplier region."""
    parts = (
        read_table(spark, root, "part")
        .select("p_partkey", "p_brand", "p_type")
        .where(F.col("p_type") == category)
    )
    regions = read_dimension(spark, root, "region").where(F.col("r_name") == region)
    nations = read_dimension(spark, root, "nation").join(
        regions, F.col("n_regionkey") == F.col("r_regionkey"), "left_semi"
    )
    suppliers = read_table(spark, root, "supplier").select("s_suppkey", "s_nationkey").join(
        nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_orderdate")
    lines = (
        read_table(spark, root, "lineitem")
        .select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left_semi")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .withColumn("discount", _discount())
    )
    return lines.groupBy(
        F.year("o_orderdate").alias("year"), F.col("p_brand").alias("brand")
    ).agg(F.sum(_net_revenue()).cast("decimal(38,2)").alias("revenue"))


def ssb_drill(
    spark: SparkSession,
    root: str,
    month: str = "1997-12",
    region_keys: tuple[int, ...] = (1, 2),
) -> DataFrame:
    """Net revenue between customer and supplier cities for one month, both
    cities inside the given regions."""
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    nations = read_dimension(spark, root, "nation").where(
        F.col("n_regionkey").isin(list(region_keys))
    )
    c_nation = nations.select(F.col("n_nationkey").alias("c_nk"), F.col("n_name").alias("c_city"))
    s_nation = nations.select(F.col("n_nationkey").alias("s_nk"), F.col("n_name").alias("s_city"))
    customers = read_table(spark, root, "customer").select("c_custkey", "c_nationkey").join(
        c_nation, F.col("c_nationkey") == F.col("c_nk")
    )
    suppliers = read_table(spark, root, "supplier").select("s_suppkey", "s_nationkey").join(
        s_nation, F.col("s_nationkey") == F.col("s_nk")
    )
    orders = (
        read_table(spark, root, "orders")
        .select("o_orderkey", "o_custkey", "o_orderdate")
        .where(_in_period("o_orderdate", start.isoformat(), end.isoformat()))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
    )
    lines = (
        read_table(spark, root, "lineitem")
        .select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .withColumn("discount", _discount())
    )
    out = lines.groupBy("c_city", "s_city", F.year("o_orderdate").alias("year")).agg(
        F.sum(_net_revenue()).cast("decimal(38,2)").alias("revenue")
    )
    return out.orderBy(
        F.col("year").asc(), F.col("revenue").desc(), F.col("c_city").asc(), F.col("s_city").asc()
    )


def lineorder(spark: SparkSession, root: str, how: str = "left") -> DataFrame:
    """Every line with its order's date and customer (NULL when the order
    is missing; with ``how='inner'`` such lines are left out)."""
    orders = read_table(spark, root, "orders").select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_date"), F.col("o_custkey").alias("custkey")
    )
    lines = read_table(spark, root, "lineitem")
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), how).select(
        *lines.columns, "order_date", "custkey"
    )


def _colocated(lines: DataFrame, parts: DataFrame) -> DataFrame:
    joined = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
    joined = joined.where(F.col("order_date").isNotNull()).withColumn("discount", _discount())
    out = joined.groupBy("order_date").agg(
        F.sum(_discount_revenue()).cast("decimal(38,2)").alias("revenue")
    )
    return out.orderBy("order_date")


def ssb_colocated(spark: SparkSession, root: str) -> DataFrame:
    """Discount revenue per order date, lines joined to their parts."""
    orders = read_table(spark, root, "orders").select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_date")
    )
    lines = (
        read_table(spark, root, "lineitem")
        .select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    parts = read_table(spark, root, "part").select("p_partkey")
    return _colocated(lines, parts)


def store_ssb_layout(
    spark: SparkSession, root: str, out: str, buckets: int | None = None, database: str = "ssb_layout", how: str = "left"
) -> dict[str, DataFrame]:
    """Store the benchmark star for joins without data movement.

    ``lineorder`` and ``part`` are bucketed on the part key into the same
    number of buckets (``lineorder`` sorted by order date within each), so
    their join reads matching buckets side by side. Customer, supplier,
    nation and region stay plain Parquet; queries broadcast them when they
    are small enough, which the optimizer checks from their size. The number
    of buckets follows the number of lines, so that a bucket stays small
    enough for one task. ``how`` is that of ``lineorder``.
    """
    buckets = buckets or max(LEAST_BUCKETS, -(-read_table(spark, root, "lineitem").count() // BUCKET_LINES))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables: dict[str, DataFrame] = {}

    def bucketed(name: str, df: DataFrame, key: str, sort: str | None) -> None:
        tables[name] = write_distributed(df, f"{database}.{name}", f"{out}/{name}", buckets, key, sort)

    small = ("customer", "supplier", "nation", "region")
    run_writes(
        [
            lambda: bucketed("lineorder", lineorder(spark, root, how), "l_partkey", "order_date"),
            lambda: bucketed("part", read_table(spark, root, "part"), "p_partkey", None),
        ]
        + [lambda name=name: read_table(spark, root, name).write.mode("overwrite").parquet(f"{out}/{name}")
           for name in small]
    )
    for name in small:
        tables[name] = spark.read.parquet(f"{out}/{name}")
    return tables


def ssb_colocated_on_layout(tables: dict[str, DataFrame]) -> DataFrame:
    """``ssb_colocated`` over the stored layout: the bucketed join of
    lineorder and part needs no exchange."""
    lines = tables["lineorder"].where(F.col("order_date").isNotNull())
    return _colocated(lines, tables["part"].select("p_partkey"))


def ssb_one_dim_on_layout(tables: dict[str, DataFrame], year: int = 1997) -> DataFrame:
    """``ssb_one_dim`` over the stored layout: one scan, no join."""
    lines = tables["lineorder"].where((F.col("l_quantity") < 24) & _in_days(f"{year}-01-01", f"{year + 1}-01-01"))
    lines = lines.withColumn("discount", _discount()).where(F.col("discount").between(1, 3))
    return lines.agg(F.sum(_discount_revenue()).cast("decimal(38,2)").alias("revenue"))


def ssb_two_dim_on_layout(tables: dict[str, DataFrame], category: str = "PROMO", region: str = "AMERICA") -> DataFrame:
    """``ssb_two_dim`` over the stored layout: parts join bucket by bucket."""
    parts = tables["part"].where(F.col("p_type") == category).select("p_partkey", "p_brand")
    regions = tables["region"].where(F.col("r_name") == region)
    nations = tables["nation"].join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
    suppliers = tables["supplier"].join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
    lines = tables["lineorder"].join(parts, F.col("l_partkey") == F.col("p_partkey"))
    lines = lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left_semi").withColumn("discount", _discount())
    return lines.groupBy(F.year("order_date").alias("year"), F.col("p_brand").alias("brand")).agg(
        F.sum(_net_revenue()).cast("decimal(38,2)").alias("revenue")
    )


def ssb_drill_on_layout(tables: dict[str, DataFrame], month: str = "1997-12", region_keys: tuple[int, ...] = (1, 2)) -> DataFrame:
    """``ssb_drill`` over the stored layout: the orders need no join."""
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start + _dt.timedelta(days=32)).replace(day=1)
    lines = tables["lineorder"].where(_in_days(start.isoformat(), end.isoformat())).withColumn("discount", _discount())
    nations = tables["nation"].where(F.col("n_regionkey").isin(list(region_keys)))
    for table, key, nation, own, city in (
        ("customer", "c_custkey", "c_nationkey", "custkey", "c_city"), ("supplier", "s_suppkey", "s_nationkey", "l_suppkey", "s_city"),
    ):
        named = tables[table].select(key, nation).join(nations, F.col(nation) == F.col("n_nationkey"))
        lines = lines.join(named.select(F.col(key).alias("_key"), F.col("n_name").alias(city)), F.col(own) == F.col("_key")).drop("_key")
    return lines.groupBy("c_city", "s_city", F.year("order_date").alias("year")).agg(
        F.sum(_net_revenue()).cast("decimal(38,2)").alias("revenue")
    )


def _in_days(start: str, end: str) -> Column:
    return (F.col("order_date") >= F.lit(start).cast("date")) & (F.col("order_date") < F.lit(end).cast("date"))


def compare_results(name: str, plain: DataFrame, stored: DataFrame) -> DataFrame:
    """One row on two results with a ``revenue`` column: rows and revenue of
    the first, and the rows that only one of them has (repeats counted)."""
    sides = [df.select(*plain.columns, F.lit(one).alias("_plain"), F.lit(1 - one).alias("_stored")) for df, one in ((plain, 1), (stored, 0))]
    rows = sides[0].union(sides[1]).groupBy(*plain.columns).agg(F.sum("_plain").alias("_plain"), F.sum("_stored").alias("_stored"))
    return rows.agg(
        F.lit(name).alias("query"),
        F.coalesce(F.sum("_plain"), F.lit(0)).alias("result_rows"),
        F.sum(F.when(F.col("_plain") > 0, F.col("revenue") * F.col("_plain"))).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.abs(F.col("_plain") - F.col("_stored"))), F.lit(0)).alias("differing_rows"),
    )


def ssb_layout_comparison(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The four benchmark queries on the plain tables and on the stored
    layout, one row each. Lines without an order take no part."""
    out = out or table_location(spark, "ssb_layout_compared")
    tables = store_ssb_layout(spark, root, out, database="ssb_layout_compared", how="inner")
    pairs = {
        "ssb_one_dim": (ssb_one_dim(spark, root), ssb_one_dim_on_layout(tables)),
        "ssb_two_dim": (ssb_two_dim(spark, root), ssb_two_dim_on_layout(tables)),
        "ssb_drill": (ssb_drill(spark, root), ssb_drill_on_layout(tables)),
        "ssb_colocated": (ssb_colocated(spark, root), ssb_colocated_on_layout(tables)),
    }
    compared = [compare_results(name, *both) for name, both in pairs.items()]
    return compared[0].union(compared[1]).union(compared[2]).union(compared[3])


def ssb_distributed_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the layout and return the stored lineorder rows."""
    out = out or scratch_path(spark, "ssb_layout")
    return store_ssb_layout(spark, root, out)["lineorder"]


_DISCOUNT_SQL = "CAST(round(l.l_discount * 100) AS INTEGER)"
# Net line revenue in exact decimals: round the amount in cents half up,
# then scale back to currency units.
_NET_SQL = (
    f"CAST(ROUND(CAST(l.l_extendedprice AS DECIMAL(24,6)) * (100 - {_DISCOUNT_SQL}), 0)"
    " AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2))"
)

SSB_ONE_DIM_SQL = f"""
SELECT CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2)) * {_DISCOUNT_SQL}) AS DECIMAL(38,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE year(o.o_orderdate) = 1997 AND {_DISCOUNT_SQL} BETWEEN 1 AND 3 AND l.l_quantity < 24
"""

SSB_TWO_DIM_SQL = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, p.p_brand AS brand,
       CAST(SUM({_NET_SQL}) AS DECIMAL(38,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN part p ON l.l_partkey = p.p_partkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA'
GROUP BY 1, 2
"""

SSB_DRILL_SQL = f"""
SELECT cn.n_name AS c_city, sn.n_name AS s_city, CAST(year(o.o_orderdate) AS INTEGER) AS year,
       CAST(SUM({_NET_SQL}) AS DECIMAL(38,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE o.o_orderdate >= TIMESTAMP '1997-12-01' AND o.o_orderdate < TIMESTAMP '1998-01-01'
  AND cn.n_regionkey IN (1, 2) AND sn.n_regionkey IN (1, 2)
GROUP BY 1, 2, 3
ORDER BY year, revenue DESC, c_city, s_city
"""

SSB_COLOCATED_SQL = f"""
SELECT CAST(o.o_orderdate AS DATE) AS order_date,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2)) * {_DISCOUNT_SQL}) AS DECIMAL(38,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN part p ON l.l_partkey = p.p_partkey
WHERE o.o_orderdate IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SSB_DISTRIBUTED_LAYOUT_SQL = """
SELECT l.*, CAST(o.o_orderdate AS DATE) AS order_date, o.o_custkey AS custkey
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
"""


def _compared_sql(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS query, COUNT(*) AS result_rows, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, 0 AS differing_rows"
        f" FROM ({sql})"
    )


SSB_LAYOUT_COMPARISON_SQL = " UNION ALL ".join(
    [
        _compared_sql("ssb_one_dim", SSB_ONE_DIM_SQL),
        _compared_sql("ssb_two_dim", SSB_TWO_DIM_SQL),
        _compared_sql("ssb_drill", SSB_DRILL_SQL),
        _compared_sql("ssb_colocated", SSB_COLOCATED_SQL),
    ]
)
