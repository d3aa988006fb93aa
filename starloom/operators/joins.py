"""Join patterns of dimensional models beyond a plain equi-join.

Spark chooses the physical join; these functions only state the logic.
Dimensions are reduced to one row per key before joining so a lookup never
multiplies fact rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructField, StructType


def lookup_first(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column, str]],
    order: Sequence[str],
    take: Sequence[str],
) -> DataFrame:
    """At most one match per row: the dimension row with the smallest
    ``order`` among those whose key columns equal the row's expressions;
    NULLs on a miss.

    ``on`` pairs an expression over ``df`` with a dimension column.
    """
    dim_keys = [d for _, d in on]
    reduced = dim.groupBy(*dim_keys).agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in take]), F.struct(*order)).alias("_hit")
    )
    reduced = reduced.select(
        *[F.col(d).alias(f"_k{i}") for i, d in enumerate(dim_keys)], "_hit"
    )
    cond = [expr == reduced[f"_k{i}"] for i, (expr, _) in enumerate(on)]
    out = df.join(reduced, cond, "left")
    return out.select(*df.columns, *[F.col(f"_hit.{c}").alias(c) for c in take])


def semi_join_all(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Keep fact rows whose every foreign key exists in its dimension.

    Each check is (fact column, dimension, dimension key expression). A NULL
    foreign key never matches, so the row drops out.
    """
    for fk, dim, key in checks:
        keys = dim.select(key.alias("_key")).where(F.col("_key").isNotNull()).distinct()
        fact = fact.join(keys, fact[fk] == keys["_key"], "left_semi")
    return fact


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, key: Column) -> DataFrame:
    """Distinct fact key values (NULL included) with no dimension match,
    with the number of fact rows carrying each."""
    counts = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    keys = dim.select(key.alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return counts.join(keys, counts[fk] == keys["_key"], "left_anti")


def right_unmatched(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Rows of ``right`` with no match in ``left`` (a right outer join that
    keeps only the unmatched side)."""
    lk = left.select(F.col(on).alias("_left_key")).distinct()
    joined = lk.join(right, lk["_left_key"] == right[on], "right")
    return joined.where(F.col("_left_key").isNull()).select(*right.columns)


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    roles: Sequence[tuple[str, str, str, str]],
) -> DataFrame:
    """Join one dimension several times in different roles.

    Each role is (fact column, dimension key, prefix for the dimension's
    columns, join type) — e.g. a required role as ``inner`` and an optional
    one as ``left``.
    """
    for fk, dk, prefix, how in roles:
        aliased = dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])
        fact = fact.join(aliased, fact[fk] == aliased[f"{prefix}{dk}"], how)
    return fact


def _shuffle_partitions(spark) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def hot_keys(keyed: DataFrame, keys: Sequence[str], hot_share: float = 0.001) -> tuple[list, int]:
    """Key values that hold more than ``hot_share`` of the non-NULL keys'
    rows, with their row counts, and the total row count. There are at most
    ``1 / hot_share`` such keys, so the list is small by construction; it
    comes back to the driver. Two passes over the key columns only (a count
    and a map-side-combined count per key)."""
    keys = list(keys)
    present = keyed.select(*keys).dropna()
    total = present.count()
    if total == 0:
        return [], 0
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > F.lit(total * hot_share)).collect(), total


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_share: float = 0.001,
    salts: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` (same names on both sides) that spreads a heavy
    key over many tasks.

    Hot keys (see ``hot_keys``; found on ``key_source``, by default ``big``
    itself) are split in proportion to their share: a key holding a share
    ``s`` of the rows gets ``ceil(s * salts)`` salts, where ``salts``
    defaults to the shuffle partition count, so each piece is about one
    average partition. A big-side row of a hot key takes a salt from a hash
    of the row (repeatable); the key's ``small`` rows are repeated once per
    salt, at most about ``2 * salts`` extra rows over all hot keys. Every
    other key has salt 0. ``big`` is read once. ``how`` is ``inner`` or
    ``left``; a NULL key never matches.
    """
    keys = list(keys)
    spark = big.sparkSession
    hot, total = hot_keys(key_source if key_source is not None else big, keys, hot_share)
    if not hot:
        return big.join(small, keys, how)
    n = salts or _shuffle_partitions(spark)
    rows = [(*[r[k] for k in keys], max(1, math.ceil(r["_n"] * n / total))) for r in hot]
    key_schema = StructType([big.schema[k] for k in keys] + [StructField("_salts", LongType())])
    hot_df = F.broadcast(spark.createDataFrame(rows, key_schema))
    # Maps cannot be hashed; every other column feeds the row's salt.
    hashed = [F.col(f.name) for f in big.schema.fields if not isinstance(f.dataType, MapType)]
    salted = big.join(hot_df, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(*hashed), F.col("_salts")))
        .otherwise(F.lit(0).cast("long")),
    ).drop("_salts")
    hot_small = small.join(hot_df, keys, "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
    ).drop("_salts")
    cold_small = small.join(hot_df.select(*keys), keys, "left_anti").withColumn(
        "_salt", F.lit(0).cast("long")
    )
    return salted.join(hot_small.unionByName(cold_small), [*keys, "_salt"], how).drop("_salt")
