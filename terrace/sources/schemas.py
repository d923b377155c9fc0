"""Validate DataFrames against a declared schema, by column name, before anything is written."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terrace.errors import SchemaMismatch

# Allowed (actual, declared) casts for types that other tools commonly infer.
_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


def _validate_schema(
    actual: Mapping[str, str], expected: Mapping[str, str], allow_others: bool
) -> None:
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [
        f"{name} is {actual[name]}, not {sql_type}"
        for name, sql_type in expected.items()
        if actual.get(name, sql_type) != sql_type
    ]
    if not allow_others:
        errors += [f"{name} is unexpected" for name in actual if name not in expected]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def require_exact_schema(
    actual: Mapping[str, str], expected: Mapping[str, str]
) -> None:
    """Raise ``SchemaMismatch`` if the schemas differ, ignoring column order."""
    _validate_schema(actual, expected, allow_others=False)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Reorder the columns of ``df`` to follow ``columns``. Names and types must match exactly."""
    require_exact_schema(dict(df.dtypes), columns)
    return df if df.columns == list(columns) else df.select(*columns)


def require_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Widen inferred types to the declared ones and validate that ``df`` has at least ``columns``."""
    casts = {
        name: col(name).cast(columns[name])
        for name, sql_type in df.dtypes
        if (sql_type, columns.get(name)) in _TYPE_WIDENINGS
    }
    if casts:
        df = df.withColumns(casts)
    _validate_schema(dict(df.dtypes), columns, allow_others=True)
    return df
