"""Normal forms: list columns to rows, and entities split out of wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_first_normal_form(
    df: DataFrame,
    keys: Sequence[str],
    list_col: str,
    pos: str = "position",
    elem: str = "element",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per list element with its zero-based position.

    With ``keep_empty`` a row with an empty or NULL list keeps one row with
    NULL position and element, so no key disappears.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return df.select(*keys, explode(list_col).alias(pos, elem)).select(
        *keys, F.col(pos).cast("int").alias(pos), elem
    )


def from_first_normal_form(
    df: DataFrame, keys: Sequence[str], pos: str, elem: str, list_col: str
) -> DataFrame:
    """Rebuild list values from element rows, in position order."""
    return df.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(elem).alias("e")))),
            lambda s: s["e"],
        ).alias(list_col)
    )


def split_entity(
    df: DataFrame, determinant: str, attrs: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Move attributes that depend on ``determinant`` to their own table.

    Returns (entity, remainder): the entity has one row per determinant value
    (its attributes must be functionally dependent on it), and the remainder
    keeps every other column. Joining them on the determinant restores the
    input.
    """
    # Re-aliased columns give both outputs their own column identities, so
    # joining them back (a self-join of one lineage) resolves cleanly.
    entity = df.select(*[F.col(c).alias(c) for c in (determinant, *attrs)]).dropDuplicates(
        [determinant]
    )
    remainder = df.select(*[F.col(c).alias(c) for c in df.columns if c not in attrs])
    return entity, remainder


def join_back(remainder: DataFrame, entity: DataFrame, determinant: str) -> DataFrame:
    """Inverse of ``split_entity``."""
    return remainder.join(entity, determinant, "inner")


def extract_dimension(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Distinct (key, attributes) rows with a non-NULL key. A key whose
    attributes vary keeps one row per variant; reduce with a merge when one
    row per key is needed."""
    return df.where(F.col(key).isNotNull()).select(key, *attrs).distinct()
