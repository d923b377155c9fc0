"""Streaming jobs over the CDC feed: a deduplicated change log and hourly operation counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    hour,
    isnull,
    lit,
    make_dt_interval,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from terrace.customers import CUSTOMERS
from terrace.functions.literals import is_in_dates
from terrace.operators.cleanse import valid_rows
from terrace.operators.feed_health import get_delivery_dates
from terrace.operators.skew import fits_broadcast
from terrace.sources.versioned import VersionedTable
from terrace.spec import (
    BATCH_DATE,
    DELETE_CODE,
    INSERT_CODE,
    OPERATION,
    RECORD_ID,
    UPDATE_CODE,
    TableSpec,
)
from terrace.streaming.inbox import MicroBatch, Inbox

_COUNTERS = {
    "insert_count": INSERT_CODE,
    "update_count": UPDATE_CODE,
    "delete_count": DELETE_CODE,
}

# Partition column of the log: the event date, or null if the change has no timestamp. Changes
# delivered far from their event date go to the partition for January 1 of the event year, so
# that these outliers do not each create a small file.
CHANGE_DATE = "change_date"
_MAX_OUTLIER_DAYS = 14

# Broadcast size of one change hash.
_HASH_BYTES = 24


def _read_duplicate_candidates(
    log_df: DataFrame, changes_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a subset of the log that includes every already logged row of ``changes_df``.

    Reads only the partitions that could contain the changes. If their hashes are small enough to
    broadcast, a semi join filters the log further before any shuffle.
    """
    counts_by_date = dict(
        changes_df.groupBy(col(spec.order).cast("date")).count().collect()
    )
    partition_dates = {
        candidate
        for day in counts_by_date
        if day
        for candidate in (day, day.replace(month=1, day=1))
    }
    matches_null_partition = isnull(CHANGE_DATE) & lit(None in counts_by_date)
    pruned_df = log_df.where(
        is_in_dates(CHANGE_DATE, sorted(partition_dates)) | matches_null_partition
    )
    if not fits_broadcast(
        changes_df.sparkSession, sum(counts_by_date.values()) * _HASH_BYTES
    ):
        return pruned_df
    row_hash = xxhash64(*spec.changes.columns)
    incoming_hashes_df = broadcast(changes_df.select(row_hash.alias("_digest")))
    return pruned_df.join(incoming_hashes_df, row_hash == col("_digest"), "left_semi")


def stream_distinct_changes(
    spark: SparkSession, inbox: Inbox, log: str, spec: TableSpec = CUSTOMERS
) -> StreamingQuery:
    """Append each distinct valid change to a log once, however late its duplicates arrive.

    Unbounded lateness rules out a watermark, so streaming state would grow indefinitely.
    Deduplicating against the log instead needs no executor state and survives checkpoint loss.
    """
    event_date = col(spec.order).cast("date")
    is_outlier = F.abs(datediff(BATCH_DATE, event_date)) > _MAX_OUTLIER_DAYS
    partition_date = when(is_outlier, trunc(event_date, "year")).otherwise(event_date)
    changes_df = valid_rows(
        inbox.landed_rows(spark, spec.changes), spec.changes
    ).select(*spec.changes.columns, partition_date.alias(CHANGE_DATE))
    # A struct join key makes the comparison null-safe.
    change_key = struct(*spec.changes.columns).alias("change")

    def append_new_changes(micro_batch: MicroBatch) -> None:
        table = micro_batch.table(log)
        if micro_batch.is_in(table):
            return
        new_changes_df = micro_batch.rows.groupBy(change_key).agg(
            F.max(CHANGE_DATE).alias(CHANGE_DATE)
        )
        if table.latest():
            existing_df = _read_duplicate_candidates(
                table.read(), micro_batch.rows, spec
            )
            new_changes_df = new_changes_df.join(
                existing_df.select(change_key), "change", "left_anti"
            )
        staged = table.stage(
            new_changes_df.select("change.*", CHANGE_DATE), partition_by=CHANGE_DATE
        )
        table.append_staged(staged, marks=micro_batch.marks())

    return inbox.follow(changes_df, append_new_changes)


def _truncate_to_hour(timestamp: Column) -> Column:
    # Avoid date_trunc, which depends on the session time zone and its DST transitions.
    day_start = timestamp.cast("date").cast("timestamp_ntz")
    return day_start + make_dt_interval(hours=hour(timestamp))


def _filter_uncounted_changes(
    changes_df: DataFrame, counted_ids_table: VersionedTable
) -> DataFrame:
    """Return the distinct changes whose record ids have not been counted yet.

    Duplicates share a delivery date, so only the ids for the dates in ``changes_df`` are read.
    """
    if counted_ids_table.latest() is None:
        return changes_df.distinct()
    counted_df = counted_ids_table.read().where(
        is_in_dates(BATCH_DATE, get_delivery_dates(changes_df))
    )
    return changes_df.distinct().join(counted_df, RECORD_ID, "left_anti")


def stream_hourly_counts(
    spark: SparkSession,
    inbox: Inbox,
    hourly: str,
    set_aside: str,
    counted_ids: str,
    lateness_days: int = 2,
    spec: TableSpec = CUSTOMERS,
) -> StreamingQuery:
    """Maintain insert, update and delete counts per event-time hour, counting each record once.

    Changes with no timestamp, or delivered more than ``lateness_days`` after their event date,
    are quarantined in ``set_aside``. Unlike a watermark, this threshold is independent of
    micro-batch boundaries, never drops rows silently and does not delay results for recent hours.
    """
    event_time = col(spec.order)
    is_on_time = event_time.isNotNull() & (
        datediff(BATCH_DATE, event_time.cast("date")) <= lateness_days
    )

    def update_hourly_counts(micro_batch: MicroBatch) -> None:
        hourly_table, quarantine_table, counted_ids_table = map(
            micro_batch.table, (hourly, set_aside, counted_ids)
        )
        # The ids are committed last, so a retried micro-batch identifies the same records as new.
        if micro_batch.is_in(counted_ids_table):
            return
        if not micro_batch.is_in(quarantine_table):
            quarantine_table.append(
                micro_batch.rows.where(~is_on_time), marks=micro_batch.marks()
            )
        on_time_df = micro_batch.rows.where(is_on_time).select(
            RECORD_ID, BATCH_DATE, event_time, OPERATION
        )
        staged = counted_ids_table.stage(
            _filter_uncounted_changes(on_time_df, counted_ids_table),
            partition_by=BATCH_DATE,
        )
        if not micro_batch.is_in(hourly_table):
            counts_df = staged.rows.select(
                _truncate_to_hour(event_time).alias("window_start"),
                *(
                    (col(OPERATION) == code).cast("bigint").alias(name)
                    for name, code in _COUNTERS.items()
                ),
            )
            if hourly_table.latest():
                counts_df = counts_df.unionByName(hourly_table.read())
            totals_df = counts_df.groupBy("window_start").agg(
                *(F.sum(name).alias(name) for name in _COUNTERS)
            )
            hourly_table.write(totals_df, marks=micro_batch.marks())
        counted_ids_table.append_staged(staged, marks=micro_batch.marks())

    return inbox.follow(
        valid_rows(inbox.landed_rows(spark, spec.changes), spec.changes),
        update_hourly_counts,
    )
