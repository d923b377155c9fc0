"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    records = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, record)) for record in records)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows, including duplicates, match DuckDB's."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        assert result_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        expected = to_multiset(relation.fetchall())
    actual = to_multiset(result_df)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert not missing and not unexpected, (
        f"{len(missing)} rows missing, such as {missing[:3]}; "
        f"{len(unexpected)} too many, such as {unexpected[:3]}"
    )
