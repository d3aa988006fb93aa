"""Data-quality checks. Each returns a small report DataFrame; raising on a
failed report is a separate call, so a run can log every check first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starloom.operators.joins import orphan_keys


class QualityCheckFailed(RuntimeError):
    """A data-quality report holds at least one failed check."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``has_rows`` and ``passed``. Reads at most one row
    of each table."""
    rows = [
        df.limit(1)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.lit(name).alias("table_name"),
            (F.col("_n") > 0).alias("has_rows"),
            (F.col("_n") > 0).alias("passed"),
        )
        for name, df in tables.items()
    ]
    return _union(rows)


def raise_on_failure(report: DataFrame, what: str = "quality check") -> DataFrame:
    """Raise ``QualityCheckFailed`` listing the failed rows of a report;
    return the report unchanged otherwise. The report is small."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise QualityCheckFailed(f"{what} failed: {[r.asDict() for r in failed]}")
    return report


def table_census(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Row count and first/last time per table, one aggregate pass each."""
    rows = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(t).alias("first_time"),
            F.max(t).alias("last_time"),
        ).select(F.lit(name).alias("table_name"), "row_count", "first_time", "last_time")
        for name, (df, t) in tables.items()
    ]
    return _union(rows)


def check_foreign_keys(
    fact: DataFrame,
    relationships: Sequence[tuple[str, str, DataFrame, Column]],
    nulls_ok: bool = False,
) -> DataFrame:
    """Orphan keys per relationship (name, fact column, dimension, key).

    ``orphan_keys`` counts distinct unmatched key values (a NULL key is one
    value), ``orphan_rows`` the fact rows carrying them; ``passed`` when no
    row is orphaned. With ``nulls_ok`` a NULL key is not an orphan.
    """
    rows = []
    for name, fk, dim, key in relationships:
        orphans = orphan_keys(fact, fk, dim, key)
        if nulls_ok:
            orphans = orphans.where(F.col(fk).isNotNull())
        rows.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_keys"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            ).select(
                F.lit(name).alias("relationship"),
                "orphan_keys",
                "orphan_rows",
                (F.col("orphan_rows") == 0).alias("passed"),
            )
        )
    return _union(rows)


def check_constraints(
    df: DataFrame,
    key: str | Sequence[str] | None = None,
    not_null: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Duplicate keys, NULLs in required columns and over-long text.

    Checks are ``duplicate_<key>`` (key values held by more than one row),
    ``null_<col>`` and ``<col>_over_<width>`` (longer than ``width``
    characters). One aggregation pass for the row checks, one for the key.
    """
    widths = dict(widths or {})
    rows = []
    if key is not None:
        keys = [key] if isinstance(key, str) else list(key)
        dup = (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("failures"))
            .select(F.lit(f"duplicate_{'_'.join(keys)}").alias("check_name"), "failures")
        )
        rows.append(dup)
    exprs = {f"null_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    exprs.update(
        {f"{c}_over_{w}": F.count_if(F.char_length(c) > w) for c, w in widths.items()}
    )
    if exprs:
        wide = df.agg(*[e.alias(n) for n, e in exprs.items()])
        stack = ", ".join(f"'{n}', `{n}`" for n in exprs)
        rows.append(wide.selectExpr(f"stack({len(exprs)}, {stack}) as (check_name, failures)"))
    out = _union(rows)
    return out.select(
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_schema(
    spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare column names and Spark SQL type names with an expected list.

    One row per name on either side; ``ok`` when both sides have the column
    with the same type. Only the schema is read, never the rows.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = dict(expected)
    names = list(wanted) + [n for n in actual if n not in wanted]
    rows = [
        (n, wanted.get(n), actual.get(n), n in wanted and n in actual and wanted[n] == actual[n])
        for n in names
    ]
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("expected_type", StringType(), True),
            StructField("actual_type", StringType(), True),
            StructField("ok", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def reconcile(a: DataFrame, b: DataFrame, a_name: str, b_name: str, side: str = "side") -> DataFrame:
    """Rows present more often in one input than the other, labelled by side
    and repeated by the surplus. Empty when the two agree as multisets.

    Each side is first counted per distinct row (combined map-side), then
    the counts are matched with a NULL-safe full outer join, so repeated
    rows travel once.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cb = cb.select(*[F.col(c).alias(f"_b_{c}") for c in cols], "_nb")
    joined = ca.join(cb, [ca[c].eqNullSafe(cb[f"_b_{c}"]) for c in cols], "full")
    diff = F.coalesce(F.col("_na"), F.lit(0)) - F.coalesce(F.col("_nb"), F.lit(0))
    rows = joined.select(
        *[F.when(F.col("_na").isNotNull(), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c) for c in cols],
        diff.alias("_diff"),
    ).where(F.col("_diff") != 0)
    return rows.select(
        F.when(F.col("_diff") > 0, F.lit(a_name)).otherwise(F.lit(b_name)).alias(side),
        *cols,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_diff")).cast("int"))).alias("_copy"),
    ).drop("_copy")
