"""Read job inputs from CSV files, Parquet, a versioned table or a DataFrame."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from terrace.errors import SchemaMismatch
from terrace.functions.literals import is_in_dates
from terrace.sources.deliveries import (
    HEADER_MATCHES,
    LINE_COLUMNS,
    LOST_VALUES,
    Deliveries,
)
from terrace.sources.filesystem import HadoopDirectory, ScratchDirectory
from terrace.sources.schemas import require_columns
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE, RECORD_ID

Source = str | DataFrame

_CSV_NAME = re.compile(r"\.csv(\.\w+)?$")

# Exceeds the line count of any file, while leaving room for 92 million files in a 64-bit ID.
_IDS_PER_FILE = 10**11

# Materialising a feed costs about as much as this many filtered scans of it.
_MAX_RESCANS = 8


def is_csv_source(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` points to CSV files (optionally compressed) or a directory of them."""
    if isinstance(source, DataFrame):
        return False
    return bool(_CSV_NAME.search(source)) or HadoopDirectory(spark, source).has_match(
        "*.{csv,csv.*}"
    )


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest version of a versioned table, or plain Parquet, without enforcing a schema."""
    if isinstance(source, DataFrame):
        return source
    if HadoopDirectory(spark, source).has_match("{_commits,data}"):
        return VersionedTable(spark, source).read()
    return spark.read.parquet(source)


def read_deliveries(
    spark: SparkSession, source: Source, scratch: ScratchDirectory
) -> Deliveries:
    """Read CSV files with headers, either directly or from a table of their numbered lines.

    Files are copied to ``scratch`` to assign line numbers.
    """
    if is_csv_source(spark, source):
        return Deliveries.of_files(source, scratch)
    return Deliveries(require_columns(read_table(spark, source), LINE_COLUMNS))


def _read_full_batch(deliveries: Deliveries, columns: Mapping[str, str]) -> DataFrame:
    if (
        mismatch := deliveries.header_report(columns)
        .where(f"NOT ({HEADER_MATCHES})")
        .first()
    ):
        raise SchemaMismatch(
            f"{mismatch.file_path}: missing columns {mismatch.missing}, unexpected {mismatch.unexpected}"
        )
    return deliveries.rows_with_losses(columns)


@contextmanager
def open_batch(
    spark: SparkSession, source: Source, columns: Mapping[str, str]
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield a schema-validated batch and its cast failure counts.

    The DataFrame has ``columns``, matched by name, plus any columns added at ingestion. It is only
    valid inside the ``with`` block, as temporary copies of CSV files are deleted on exit. For CSV
    batches, ``lost_<column>`` counts the values that could not be cast to the declared type.

    Raises:
        SchemaMismatch: If a column is missing or has the wrong type, or if a CSV file is empty
            or has a mismatched header. Loading a partial batch would silently drop changes.
    """
    if not is_csv_source(spark, source):
        yield require_columns(read_table(spark, source), columns), {}
        return
    with ScratchDirectory(spark) as scratch:
        rows = _read_full_batch(Deliveries.of_files(source, scratch), columns)
        cast_failures = dict(
            rows.select(explode(LOST_VALUES)).groupBy("col").count().collect()
        )
        cast_columns = (
            name for name, sql_type in columns.items() if sql_type != "string"
        )
        yield rows.drop(LOST_VALUES), {
            f"lost_{name}": cast_failures.get(name, 0) for name in cast_columns
        }


def with_record_id(rows: DataFrame) -> DataFrame:
    """Ensure ``rows`` has a ``record_id`` in arrival order, derived from file and line for CSV."""
    if RECORD_ID not in rows.columns and {"file_id", "line_no"} <= set(rows.columns):
        rows = rows.withColumn(
            RECORD_ID, col("file_id") * _IDS_PER_FILE + col("line_no")
        )
    return require_columns(rows, {RECORD_ID: "bigint"})


class BatchInputs(ExitStack):
    """Open multiple inputs with ``open_batch`` and keep them valid until the ``with`` block exits.

    Attributes:
        lost: Cast failure counts per column, summed across all inputs.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self.lost: Counter[str] = Counter()

    def rows(self, source: Source, columns: Mapping[str, str]) -> DataFrame:
        rows, cast_failures = self.enter_context(
            open_batch(self._spark, source, columns)
        )
        self.lost.update(cast_failures)
        return rows

    def records(self, source: Source, columns: Mapping[str, str]) -> DataFrame:
        return with_record_id(self.rows(source, columns))


@contextmanager
def day_by_day(rows: DataFrame, days: Sequence[date]) -> Iterator[list[DataFrame]]:
    """Yield a list of per-day DataFrames. A long backlog is partitioned once to avoid rescans."""
    with ExitStack() as stack:
        if len(days) > _MAX_RESCANS:
            rows = stack.enter_context(ScratchDirectory(rows.sparkSession)).store(
                rows, BATCH_DATE
            )
        yield [rows.where(is_in_dates(BATCH_DATE, [day])) for day in days]
