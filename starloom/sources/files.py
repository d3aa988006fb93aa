"""File readers. Paths may be files, folders, globs or object-store URIs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


#: How delimited text keeps spaces, quotes and line breaks as they are.
TEXT_TABLE = {
    "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_text_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", header: bool = True
) -> DataFrame:
    """Delimited text under a declared schema, or all as text without one.

    A field without anything in it is NULL, and one of two quotes is empty
    text. Quoted fields can hold line breaks, so a file is read by one task;
    large tables should come in several files.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    # No text equals this mark for NULL, which stands for fields without anything.
    options = dict(TEXT_TABLE, sep=sep, header=header, multiLine=True, nullValue="\0NULL\0", emptyValue="")
    return reader.options(**options).csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_tree(spark: SparkSession, root: str, pattern: str = "*.json",
                   schema: StructType | None = None) -> DataFrame:
    """Every file matching ``pattern`` at any depth under ``root``, as one
    table; the listing is done by Spark in parallel, not by a driver loop."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON documents that span lines (one document or array per file)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with every column a string; doubled quotes are quotes."""
    return spark.read.options(sep=sep, header=header, escape='"').csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with inferred types (an extra pass; for exploration)."""
    return spark.read.options(sep=sep, header=header, escape='"', inferSchema=True).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True, null_value: str = "") -> DataFrame:
    """Delimited text bound by position to a declared schema; fields equal
    to ``null_value`` are NULL."""
    return spark.read.schema(schema).options(
        sep=sep, header=header, escape='"', nullValue=null_value
    ).csv(path)


def scan_csv_dir(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """All delimited files of a folder, each with its own header, as one
    table of strings."""
    return spark.read.options(sep=sep, header=True, escape='"').csv(folder)


def scan_gzip_parts(spark: SparkSession, prefix: str, sep: str = ",", header: bool = False,
                    schema: StructType | None = None, partitions: int | None = None) -> DataFrame:
    """All (gzip) parts under a key prefix. A gzip file cannot be split, so
    one large file is one task; ``partitions`` spreads it afterwards."""
    reader = spark.read.options(sep=sep, header=header, escape='"')
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(prefix + "*")
    return df.repartition(partitions) if partitions else df


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of plain or compressed text, column ``value``."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Parquet, with partition columns recovered from folder names."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def scan_period(spark: SparkSession, base: str, year: int, month: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Only the year (and month) slice of a ``year=/month=`` partitioned
    table; the partition columns are kept through ``basePath``."""
    path = f"{base}/year={year}" + (f"/month={month}" if month is not None else "")
    return spark.read.format(fmt).option("basePath", base).load(path)


def stage_json_auto(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON keys matched to staging columns by exact name; extra keys are
    ignored and missing ones NULL. Fields are read as text and converted
    with ``try_cast``, so a quoted number still loads and a bad value
    becomes NULL instead of failing the load."""
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).json(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_json_paths(spark: SparkSession, path: str, schema: StructType, json_paths: list[str]) -> DataFrame:
    """The i-th JSON path fills the i-th staging column; there must be one
    path for each column."""
    if len(json_paths) != len(schema.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(schema.fields)} columns")
    lines = spark.read.text(path)
    return lines.select(
        *[
            F.get_json_object("value", p).try_cast(f.dataType).alias(f.name)
            for p, f in zip(json_paths, schema.fields)
        ]
    )


def stage_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", skip: int = 1) -> DataFrame:
    """Delimited load that skips ``skip`` leading lines of every file.

    For 0 or 1 the reader's header option does it, for more ``lines_after``.
    """
    if skip in (0, 1):
        return spark.read.schema(schema).options(sep=sep, header=bool(skip), escape='"').csv(path)
    kept = lines_after(spark, path, skip).where(F.col("value") != "")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = kept.select(F.from_csv("value", ddl, {"sep": sep, "escape": '"'}).alias("r"))
    return parsed.select("r.*")


def lines_after(spark: SparkSession, path: str, skip: int) -> DataFrame:
    """The lines (``value``) of all text files at ``path``, at any depth,
    without the first ``skip`` lines of each file.

    A large file is read by several tasks. Only the one that reads its
    beginning skips lines, so these must lie within the first
    ``spark.sql.files.maxPartitionBytes`` of the file.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    if not skip:
        return lines
    begins = F.col("_metadata.file_block_start") == 0
    # 0 stands for lines of later stretches, which are all kept.
    file = F.when(begins, F.xxhash64("_metadata.file_path")).otherwise(F.lit(0).cast("long"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            files = batch.column(0).to_numpy()
            if not len(files):
                continue
            starts = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1]]))
            sizes = np.diff(starts, append=len(files))
            place = np.arange(len(files)) - np.repeat(starts, sizes)
            if files[0] == last:
                place[: sizes[0]] += seen
            last, seen = files[-1], int(place[-1]) + 1
            kept = pa.array((files == 0) | (place >= skip))
            yield pa.RecordBatch.from_arrays([batch.column(1).filter(kept)], ["value"])

    return lines.select(file.alias("file"), "value").mapInArrow(drop, "value string")


def parse_lines(lines: DataFrame, types: Mapping[str, str], sep: str = ",") -> DataFrame:
    """The rows that ``sinks.files.delimited_lines`` wrote as lines, with
    every value as it was. ``types`` names the columns in order. A line with a wrong number of fields or a value
    that its column can't hold is an error; lines without anything are
    skipped."""
    texts = ", ".join(f"`{name}` string" for name in types)
    options = {"sep": sep, "escape": '"', "nullValue": "\0NULL\0", "emptyValue": "", "mode": "FAILFAST"}
    rows = lines.where(F.col("value") != "").select(F.from_csv("value", texts, options).alias("r"))
    return rows.select(*[_unescaped(F.col("r")[name]).cast(kind).alias(name) for name, kind in types.items()])


def _unescaped(text: Column) -> Column:
    r"""``\n``, ``\r`` and ``\\`` back to line breaks and a backslash."""
    parts = F.transform(
        F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r"))
    )
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def from_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small table from literal rows (lookup data, test fixtures)."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and query them in SQL; a view may
    itself be a query over earlier views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
