"""Sorted CSV exports for tools that do not read Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terrace import settings
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.numbering import number_rows, with_file_metadata
from terrace.sources.versioned import Commit, VersionedTable

# Use RFC 4180 quoting with no trimming or truncation, so strings and timestamps round-trip.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

# Spark pads part numbers to five digits; beyond that, file name order would not match row order.
_MAX_PARTS = 100_000
_ROWS_PER_FILE = 1_000_000


class CsvExport:
    """Versioned CSV exports at ``location``. The latest complete export is the current one.

    Each export has its own directory, so readers never see a mix of two exports.
    """

    def __init__(
        self, spark: SparkSession, location: str, rows_per_file: int = _ROWS_PER_FILE
    ):
        options = {**_CSV_OPTIONS, "maxRecordsPerFile": str(rows_per_file)}
        self._table = VersionedTable(
            spark, location, file_format="csv", options=options
        )

    def replace(self, df: DataFrame, order_by: Sequence[str]) -> Commit:
        """Export ``df`` as CSV with headers, sorted by ``order_by`` across files in name order."""
        num_partitions = settings.SHUFFLE_PARTITIONS.of(df.sparkSession)
        partition_limit = [_MAX_PARTS] if num_partitions > _MAX_PARTS else []
        sorted_df = df.repartitionByRange(
            *partition_limit, *order_by
        ).sortWithinPartitions(*order_by)
        return self._table.write(sorted_df, replace_schema=True)

    def current_folder(self) -> str:
        return self._table.path_of(self._table.commit_of().contents.folders[0])

    def read(self) -> DataFrame:
        """Read the current export with its schema. Empty strings and nulls both read as null."""
        return self._table.read()

    def read_numbered(self) -> DataFrame:
        """Read the current export and add each row's ``export_position``.

        Numbering materializes a copy of the rows, which is kept until the application ends.
        """
        df = self.read()
        numbered_df = number_rows(
            with_file_metadata(df), ScratchDirectory(df.sparkSession)
        )
        return numbered_df.select(
            numbered_df["position"].alias("export_position"), *df.columns
        )
