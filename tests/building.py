"""Test data builders. All names and addresses in the tests are fictional."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from terrace import settings
from terrace.customers import CUSTOMERS
from terrace.functions.literals import create_literal_df

RUN_TIME = datetime(2026, 9, 13)
HEADER = ",".join(CUSTOMERS.columns)
FEED_COLUMNS = {
    "record_id": "bigint",
    **CUSTOMERS.changes.columns,
    "batch_date": "date",
}

# These settings make a few hundred rows trigger the query plans meant for large, skewed tables.
LARGE_INPUT_CONF = {
    settings.SAMPLE_INTERVAL.name: "3",
    settings.BROADCAST_BYTES.name: "0",
}


@contextmanager
def configured(spark: SparkSession, properties: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in properties}
    for name, value in properties.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], columns
    )


def timestamp_at_hour(hour_offset: int | None) -> datetime | None:
    return (
        None
        if hour_offset is None
        else datetime(2026, 9, 1) + timedelta(hours=hour_offset)
    )


def customer(
    customer_id: int | None, at_hour: int | None = 0, **values: object
) -> dict:
    """Build a customer row with valid defaults, overridden by ``values``."""
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "email": f"c{customer_id}@mail.example",
        "city": "Elm",
        "state": "North",
        "country": "Vale",
        "signup_date": date(2024, 1, 15),
        "status": "ACTIVE",
        "updated_at": timestamp_at_hour(at_hour),
        **values,
    }


def change(
    operation: str | None, *args: int | None, day: int = 1, **values: object
) -> dict:
    return customer(*args, operation=operation, batch_date=date(2026, 9, day), **values)


def customers(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_df(spark, rows, CUSTOMERS.columns)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw feed DataFrame, using each row's index as its record id unless it has one."""
    rows_with_ids = [
        {"record_id": record_id, **row} for record_id, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows_with_ids, FEED_COLUMNS)


def cities_by_customer(df: DataFrame) -> dict[int, str]:
    """Map each customer id to its city, which tests use to distinguish versions of a record."""
    pairs = df.select("customer_id", "city").collect()
    assert len(pairs) == len(dict(pairs)), "a customer comes twice"
    return dict(pairs)


def to_csv_line(
    row: Mapping[str, object], columns: Iterable[str] = CUSTOMERS.columns
) -> str:
    return ",".join("" if row[name] is None else str(row[name]) for name in columns)


def write_csv(
    path: Path, *rows: dict, columns: Iterable[str] = CUSTOMERS.columns
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(columns), *(to_csv_line(row, columns) for row in rows)])
    )
    return str(path)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
