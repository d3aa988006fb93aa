"""End-to-end jobs and reports.

Every public job takes ``(spark, root, ...)`` where ``root`` is a data
folder holding the raw tables (see ``starloom.catalog``), and returns a
DataFrame. Where a job's result can be stated in plain SQL, the SQL sits
beside it as a module constant named for what it computes; the tests run it
in DuckDB over the same tables and compare.
"""
