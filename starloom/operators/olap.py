"""OLAP groupings: base cells, slices, dices, roll-ups, grouping sets, cubes.

Cubes and grouping sets are one ``Expand`` plus one aggregation: the data is
scanned and shuffled once for all groupings, instead of once per grouping as
a union of group-bys would be. ``grouping_id`` tells a subtotal apart from a
real NULL in a dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def olap_cells(df: DataFrame, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """The base cube: one row per combination of ``dims`` present."""
    return df.groupBy(*dims).agg(*measures)


def olap_slice(df: DataFrame, dim: str, value, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Fix one dimension to a value; its column stays in the output."""
    return olap_cells(df.where(F.col(dim) == F.lit(value)), dims, measures)


def olap_dice(
    df: DataFrame,
    selections: Mapping[str, Sequence],
    dims: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Restrict several dimensions to value lists, then group."""
    for dim, values in selections.items():
        df = df.where(F.col(dim).isin(list(values)))
    return olap_cells(df, dims, measures)


def grouping_sets(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    dims: Sequence[str],
    measures: Sequence[Column],
    id_col: str = "grouping_id",
) -> DataFrame:
    """Aggregate over several groupings in one pass, with ``grouping_id``."""
    spec = [[F.col(c) for c in s] for s in sets]
    return df.groupingSets(spec, *dims).agg(
        *measures, F.grouping_id(*dims).cast("int").alias(id_col)
    )


def cube(
    df: DataFrame, dims: Sequence[str], measures: Sequence[Column], id_col: str = "grouping_id"
) -> DataFrame:
    """Every subset of ``dims``; NULL in a dimension with its bit set in
    ``grouping_id`` marks a subtotal."""
    return df.cube(*dims).agg(*measures, F.grouping_id(*dims).cast("int").alias(id_col))


def union_of_groupings(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    dims: Sequence[str],
    measures: Sequence[Column],
    id_col: str = "grouping_id",
) -> DataFrame:
    """The same cells as ``grouping_sets`` built as a union of group-bys
    padded with typed NULLs. It reads the input once per grouping; it exists
    to check the one-pass forms against."""
    parts = []
    for s in sets:
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in s)
        part = df.groupBy(*s).agg(*measures, F.count("*").alias("_rows"))
        # A total over no rows is no group.
        part = part.where("_rows > 0").drop("_rows")
        part = part.select(
            *[
                F.col(d) if d in s else F.lit(None).cast(df.schema[d].dataType).alias(d)
                for d in dims
            ],
            *[c for c in part.columns if c not in dims],
            F.lit(gid).cast("int").alias(id_col),
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
