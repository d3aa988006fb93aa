"""Fixity audit of archive replicas with Merkle trees.

Every record of an archive is hashed. Records are grouped by ranges of their
byte offsets, and each range hashes what it holds; wider ranges hash the
narrower ones below them, up to one root per archive. Two replicas are
compared root by root. Only below roots that differ are the next ranges
compared, and so on down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored

#: Bytes of the narrowest ranges, and how many of them the next wider one spans.
SPAN = 1 << 20
FANOUT = 64


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive, start, offset, record_id, hash``, one row per place.

    ``hash`` lists ``record_id:sha256:copies`` of everything stored there,
    ``-`` standing for a missing id or payload. ``start`` is the offset;
    records without one are placed below zero by their content.
    """
    digest = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("-"))
    content = F.concat_ws(":", F.coalesce(F.col("record_id").cast("string"), F.lit("-")), "digest")
    rows = records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        F.col("offset").cast("long").alias("offset"), "record_id", digest.alias("digest"),
    )
    start = F.coalesce("offset", -1 - F.pmod(F.xxhash64("record_id", "digest"), F.lit(1 << 40)))
    copies = rows.groupBy("archive", start.alias("start"), "offset", "record_id", content.alias("content")).count()
    return copies.groupBy("archive", "start").agg(
        F.min("offset").alias("offset"),
        F.min("record_id").alias("record_id"),
        F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "content", "count"))), ",").alias("hash"),
    )


def _range(width: int | None) -> Column:
    """Start of the range around ``start``; without a width, of the archive."""
    return F.col("start") - F.pmod("start", F.lit(width)) if width else F.lit(0).cast("long")


def hash_tree(records: DataFrame, widths: list[int | None]) -> list[DataFrame]:
    """The levels of every archive's tree: the hashed records, then the
    ranges of each width. A range hashes its members in order of offset."""
    levels = [records]
    for width in widths:
        members = F.transform(F.sort_array(F.collect_list(F.struct("start", "hash"))), lambda m: F.concat_ws("=", m["start"], m["hash"]))
        ranges = levels[-1].groupBy("archive", _range(width).alias("range")).agg(F.sha2(F.array_join(members, ";").cast("binary"), 256).alias("hash"))
        levels.append(stored(ranges.withColumnRenamed("range", "start"), "ranges"))
    return levels


def _differing(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Places whose hashes differ, or that only one side has."""
    left, right = (side.select("archive", "start", F.struct(*[c for c in side.columns if c not in ("archive", "start")]).alias(name))
                   for side, name in ((original, "original"), (replica, "replica")))
    return left.join(right, ["archive", "start"], "full").where(~F.col("original.hash").eqNullSafe(F.col("replica.hash")))


def audit_replicas(original: DataFrame, replica: DataFrame, span: int = SPAN, fanout: int = FANOUT) -> DataFrame:
    """Every place where two replicas of a set of archives differ.

    Both have the columns ``archive, offset, record_id, payload``; others are
    ignored. Returns ``archive, offset, record_id, state, original, replica``
    where ``state`` is ``changed``, ``missing`` (from the replica) or
    ``added`` (to it), and the last two say what each side holds, as
    ``record_id:sha256:copies``. Equal or empty replicas give no rows. A
    NULL archive counts as an archive without a name; NULL and empty payloads
    differ. Repeated rows are one place whose number of copies must match. A
    changed record without an offset is one missing and one added.
    """
    sides = [stored(record_hashes(side), "records") for side in (original, replica)]
    reach = max(side.agg(F.max(F.abs("start"))).first()[0] or 0 for side in sides)
    widths: list[int | None] = [span]
    while widths[-1] <= reach:
        widths.append(widths[-1] * fanout)
    widths.append(None)
    trees = [hash_tree(side, widths) for side in sides]
    differing = _differing(trees[0].pop(), trees[1].pop())
    while widths:
        suspects = stored(differing.select("archive", F.col("start").alias("range")), "suspects")
        inside = _range(widths.pop())
        differing = _differing(*(tree.pop().withColumn("range", inside).join(suspects, ["archive", "range"], "left_semi").drop("range") for tree in trees))
    state = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "added").otherwise("changed")
    return differing.select(
        "archive",
        F.coalesce("original.offset", "replica.offset").alias("offset"),
        F.coalesce("original.record_id", "replica.record_id").alias("record_id"),
        state.alias("state"),
        F.col("original.hash").alias("original"),
        F.col("replica.hash").alias("replica"),
    )
