"""Named queries: functions of ``(spark, data_dir)`` over a directory of ``NAME.parquet`` tables.

Queries treat that directory as read-only; jobs that write output run in a new workspace. Each
module has a matching ``*_sql`` module with the DuckDB reference SQL that the tests compare against.
"""
