"""File sinks: CSV, Parquet, partitioned lakes, columnar copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.files import TEXT_TABLE, read_text_table


def write_csv(df: DataFrame, path: str, quote_all: bool = False, single_file: bool = False,
              mode: str = "overwrite", null_value: str = "") -> None:
    """UTF-8 CSV with a header; quotes inside quoted fields are doubled and
    surrounding spaces are kept (the writer would otherwise trim them).

    NULL is written as ``null_value``. With the default empty marker a
    reader cannot tell NULL from empty text; pass a marker such as ``\\N``
    (and the same to the reader) when that matters.

    ``single_file`` coalesces to one partition for a hand-off file; leave it
    off for large outputs so the write stays parallel.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("quoteAll", quote_all)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_value)
        .csv(path)
    )


def write_text_table(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, by: Sequence[str] = (), compression: str = "none"
) -> None:
    """Delimited text from which ``sources.files.read_text_table`` restores
    every value.

    NULL is written as nothing and empty text as two quotes. Quotes are
    doubled, and fields with quotes, separators or line breaks are quoted.
    Each value of the columns ``by`` gets a folder of its own. A table with a
    single column can't be told from blank lines and is refused.
    """
    if len(df.columns) < 2:
        raise ValueError("a text table needs two columns at least")
    options = dict(TEXT_TABLE, sep=sep, header=header, nullValue="", emptyValue='""', compression=compression)
    rows = df.hint("rebalance", *by) if by else df
    rows.write.mode("overwrite").options(**options).partitionBy(*by).csv(path)


def delimited_lines(df: DataFrame, sep: str = ",") -> Column:
    r"""Each row of ``df`` as one line of delimited text, from which
    ``sources.files.parse_lines`` restores every value.

    NULL is nothing and empty text two quotes. Line breaks are written as
    ``\n`` and ``\r`` and a backslash as two, so a row never spans lines and
    large files can be read in parts.
    """
    if len(df.columns) < 2:
        raise ValueError("delimited lines need two columns at least")
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        for mark, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
            text = F.replace(text, F.lit(mark), F.lit(escaped))
        fields.append(text.alias(name))
    options = {"sep": sep, "escape": '"', "nullValue": "", "emptyValue": '""'}
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.to_csv(F.struct(*fields), options | spaces)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  compression: str | None = None) -> None:
    """Parquet; ``mode`` is ``overwrite`` or ``error`` (fail if present).
    The codec defaults to the session's ``spark.sql.parquet.compression.codec``."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
    dynamic: bool = False, tasks: int | None = None,
) -> None:
    """One directory per value of ``by``.

    Rows are first rebalanced on the partition columns, so each task writes
    few directories; adaptive execution splits a value that holds many rows
    over several tasks (several files in its directory) and merges small
    ones, so a hot value never lands in one writer. With ``dynamic`` an
    overwrite replaces only the partitions present in ``df``.

    Very many small directories take long for their few bytes. Give the
    number of ``tasks`` then: they are not merged by size, and each value
    goes to one of them.
    """
    rows = df.repartition(tasks, *by) if tasks else df.hint("rebalance", *by)
    (
        rows
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*by)
        .parquet(path)
    )


def to_columnar(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    codec: str = "zstd",
) -> DataFrame:
    """Copy delimited text to compressed Parquet, binding columns to a
    declared schema by position; returns the Parquet table read back. Empty
    text, NULL and line breaks inside quotes are kept apart."""
    write_parquet(read_text_table(spark, src, schema, sep, header), dst, compression=codec)
    return spark.read.parquet(dst)


def run_writes(writes: list, max_parallel: int = 4) -> None:
    """Run independent write actions (callables) as concurrent Spark jobs.
    Small writes then overlap instead of each waiting for the previous one;
    the cluster schedules their tasks side by side. Errors propagate."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def write_parquet_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, max_parallel: int = 4
) -> dict[str, DataFrame]:
    """Write independent tables to ``out/<name>`` as concurrent Spark jobs
    and return them read back."""
    run_writes(
        [lambda df=df, name=name: write_parquet(df, f"{out}/{name}") for name, df in tables.items()],
        max_parallel,
    )
    return {name: spark.read.parquet(f"{out}/{name}") for name in tables}
