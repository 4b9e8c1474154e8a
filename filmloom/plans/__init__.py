"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains the tables in :data:`filmloom.schema.TABLE_SCHEMAS` as ``<name>.parquet`` and is treated
as read-only. Jobs write any output to a new directory under ``spark.checkpoint.dir``. The modules ending in ``_sql``
define equivalent DuckDB reference queries, which the tests compare against.
"""
