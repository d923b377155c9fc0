"""Predefined analyses and job runs over a folder of source Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run jobs use a
temporary warehouse under ``spark.checkpoint.dir`` and return the jobs' output. Each query module
has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
