"""Streaming ingestion of CSV files into the Bronze layer."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrace.customers import CUSTOMERS
from terrace.sources.deliveries import LINE_COLUMNS, Deliveries
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.numbering import with_file_metadata
from terrace.spec import TableSpec
from terrace.streaming.inbox import MicroBatch, Inbox

_FILES_SEEN = "files_seen"


def stream_bronze(
    spark: SparkSession,
    inbox: Inbox,
    bronze: str,
    file_log: str,
    numbered_lines: bool = False,
    spec: TableSpec = CUSTOMERS,
) -> StreamingQuery:
    """Append each incoming file with a valid header to Bronze exactly once.

    Every non-empty file is recorded in ``file_log``. Files logged with missing or unexpected
    columns are rejected without failing the stream.

    Args:
        numbered_lines: Whether the input is Parquet with one row per line instead of CSV text.
            All lines of a source file must arrive together.
    """

    def ingest_batch(micro_batch: MicroBatch) -> None:
        bronze_table = micro_batch.table(bronze)
        log_table = micro_batch.table(file_log)
        if micro_batch.is_in(bronze_table):
            return
        with ScratchDirectory(bronze_table.spark) as scratch:
            if numbered_lines:
                deliveries = Deliveries(scratch.store(micro_batch.rows))
            else:
                deliveries = Deliveries.of_text(
                    micro_batch.rows, scratch, bronze_table.mark(_FILES_SEEN) or 0
                )
            if not micro_batch.is_in(log_table):
                log_table.append(
                    deliveries.header_report(spec.columns), marks=micro_batch.marks()
                )
            commit_markers = {
                **micro_batch.marks(),
                _FILES_SEEN: log_table.commit_of().row_count,
            }
            bronze_table.append(deliveries.rows(spec.columns), marks=commit_markers)

    lines_df = (
        inbox.parquet(spark, LINE_COLUMNS)
        if numbered_lines
        else with_file_metadata(inbox.text(spark))
    )
    return inbox.follow(lines_df, ingest_batch)
