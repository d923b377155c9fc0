"""A Structured Streaming file source over a landing directory.

Spark's checkpoint tracks the files in each micro-batch and replays an incomplete batch after a
restart. Every commit records the batch id as a commit marker, so tables that already committed
the batch are skipped. Together these give each job exactly-once semantics.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from terrace.functions.names import to_ddl
from terrace.sources.filesystem import HadoopDirectory
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE, RECORD_ID, TableSpec

# By default, Spark silently skips files over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its stream id and batch id."""

    rows: DataFrame
    stream: str
    number: int

    def table(self, location: str) -> VersionedTable:
        """Open a table in the micro-batch's session, which is not the one that started the query."""
        return VersionedTable(self.rows.sparkSession, location)

    def marks(self, part_index: int = 0) -> dict[str, list[int]]:
        """Return the commit markers for this micro-batch, or for one of its sequential parts."""
        return {self.stream: [self.number, part_index]}

    def is_in(self, table: VersionedTable, part_index: int = 0) -> bool:
        """Return whether ``table`` has already committed this micro-batch, or the given part."""
        return (table.mark(self.stream) or []) >= [self.number, part_index]


@dataclass(frozen=True)
class Inbox:
    """The input directory and checkpoint location of a file stream.

    Producers must publish files atomically, for example by renaming. Files of any age are read.

    Attributes:
        interval: The trigger interval, such as '1 minute'. If unset, the job processes all
            available files and stops.
        max_files: The maximum number of files per micro-batch.
    """

    location: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit
        )

    def parquet(self, spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
        return self._reader(spark).schema(to_ddl(columns)).parquet(self.location)

    def landed_rows(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Stream a feed's raw rows with the record id and delivery date assigned at ingestion."""
        return self.parquet(
            spark, {RECORD_ID: "bigint", **spec.columns, BATCH_DATE: "date"}
        )

    def text(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).text(self.location)

    def follow(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` for each micro-batch read from this source."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so markers are keyed by its query id.
            metadata = HadoopDirectory(
                batch_df.sparkSession, self.checkpoint
            ).read_text("metadata")
            batch_handler(
                MicroBatch(batch_df, f"stream.{json.loads(metadata)['id']}", batch_id)
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def backfill(
    df: DataFrame,
    order_col: str,
    inbox: Inbox,
    job: Callable[[Inbox], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay stored rows through a streaming job, in batches of ascending ``order_col``.

    The job restarts from its checkpoint for each batch. Rows with the same ``order_col`` value
    are in the same batch.
    """
    for batch_df in _split_by_range(df, order_col, num_batches):
        batch_df.write.mode("append").parquet(inbox.location)
        job(inbox).awaitTermination()


def _split_by_range(
    df: DataFrame, order_col: str, num_splits: int
) -> Iterator[DataFrame]:
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries or ())), None]):
        split_df = df if lower is None else df.where(col(order_col) > lower)
        yield split_df if upper is None else split_df.where(col(order_col) <= upper)
