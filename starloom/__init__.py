"""starloom: dimensional ETL and OLAP on Spark DataFrames.

The package turns raw logs, catalogues and code lists into star schemas and
query-shaped tables, keeps them current with upserts, backfills and file
streams, checks them, and answers cube, clickstream, access-log and text
questions over them. Every job is a function from DataFrames (or paths) to
DataFrames; Catalyst plans the work and Spark runs it.

Subpackages:

- ``sources``: readers for JSON, CSV, text, Parquet and JDBC, plus staging.
- ``sinks``: writers for files, partitioned lakes, bucketed and catalog tables.
- ``functions``: column expressions (dates, epochs, text, hashing, casts).
- ``operators``: reusable relational building blocks (merges, skew-safe
  running counts, dense keys, OLAP groupings, quality checks).
- ``plans``: the end-to-end jobs and reports, one function per question.
- ``streaming``: incremental file ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
