"""Convert Python values to Spark literals, independent of the system and session time zones."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from terrace.functions.names import to_ddl, quoted

# JSON options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build the equivalent of ``isin`` in a single call, regardless of the number of dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{quoted(column)} IN ({date_literals})" if date_literals else "false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as commit or task results.

    Unlike ``createDataFrame`` this starts no Python workers. Missing fields are null.
    """
    payload = json.dumps(list(rows), default=lambda value: value.isoformat())
    records = from_json(
        lit(payload), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))
