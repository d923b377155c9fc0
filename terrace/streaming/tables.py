"""Streaming upserts and CDC merges into keyed tables, with incrementally maintained counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from terrace.customers import CUSTOMERS, DIMENSIONS
from terrace.errors import TerraceError
from terrace.operators import changes
from terrace.operators.batches import build_deduplicated_batch
from terrace.operators.cleanse import valid_rows
from terrace.operators.feed_health import get_delivery_dates
from terrace.operators.merge import MergeRules, ranks_higher
from terrace.plans.gold import adjust_counts, count_groups
from terrace.plans.merges import merge_delivery
from terrace.sources.inputs import Source, day_by_day, open_batch
from terrace.sources.table_merge import merge_into
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE, IS_DELETED, OPERATION, RECORD_ID, TableSpec
from terrace.streaming.inbox import MicroBatch, Inbox


def stream_changes(
    spark: SparkSession,
    inbox: Inbox,
    target: str,
    keep_changes: bool = False,
    spec: TableSpec = CUSTOMERS,
) -> StreamingQuery:
    """Merge CDC deliveries into a versioned table, committing one version per delivery date.

    A delivery's files should be published atomically, for example by renaming their directory.
    Files that arrive after their date was merged are applied as another delivery, never dropped.

    Raises:
        TerraceError: If ``inbox`` sets ``max_files``, which could split a delivery across batches.
    """
    if inbox.max_files:
        raise TerraceError(
            "deliveries are applied whole, so their files cannot be limited"
        )

    def merge_batch(micro_batch: MicroBatch) -> None:
        table = micro_batch.table(target)
        delivery_dates = get_delivery_dates(micro_batch.rows)
        with day_by_day(micro_batch.rows, delivery_dates) as deliveries:
            for part_index, (delivery_date, delivery_df) in enumerate(
                zip(delivery_dates, deliveries, strict=True)
            ):
                if not micro_batch.is_in(table, part_index):
                    merge_delivery(
                        table,
                        delivery_df,
                        spec.changes,
                        keep_changes=keep_changes,
                        details={BATCH_DATE: delivery_date.isoformat()},
                        marks=micro_batch.marks(part_index),
                    )

    return inbox.follow(inbox.landed_rows(spark, spec.changes), merge_batch)


def _upsert_latest(
    micro_batch: MicroBatch, location: str, spec: TableSpec, keep_changes: bool
) -> None:
    """Upsert a micro-batch, keeping the highest-ranked stored or incoming record for each key.

    Stored rows retain their tie-breaker columns, so the result is independent of micro-batch
    order and boundaries, and there is no limit on lateness.
    """
    table = micro_batch.table(location)
    if micro_batch.is_in(table):
        return
    dedup_spec = TableSpec(
        dict(micro_batch.rows.dtypes), spec.keys, spec.order, ties=changes.PRECEDENCE
    )
    rules = MergeRules(spec.keys, ranks_higher(spec.order, *changes.PRECEDENCE))
    deduplicated_batch = build_deduplicated_batch(micro_batch.rows, dedup_spec)
    merge_into(
        table,
        deduplicated_batch,
        rules,
        keep_changes=keep_changes,
        marks=micro_batch.marks(),
    )


def stream_upserts(
    spark: SparkSession,
    inbox: Inbox,
    initial: Source,
    target: str,
    spec: TableSpec = CUSTOMERS,
) -> StreamingQuery:
    """Upsert the latest row per key into ``target``, handling late, duplicate and out-of-order rows.

    The first run seeds the table from ``initial``, whose rows are assumed valid and win ties.
    """
    table = VersionedTable(spark, target)
    if table.latest() is None:
        with open_batch(spark, initial, spec.columns) as (
            initial_df,
            rejection_details,
        ):
            seed_df = changes.snapshot_to_changes(initial_df, spec)
            table.write(
                seed_df.drop(OPERATION), keys=spec.keys, details=rejection_details
            )
    updates_df = valid_rows(inbox.landed_rows(spark, spec), spec).select(
        *spec.columns, lit(False).alias(changes.IS_STORED), RECORD_ID
    )
    return inbox.follow(
        updates_df, lambda micro_batch: _upsert_latest(micro_batch, target, spec, False)
    )


def stream_counts(
    spark: SparkSession,
    inbox: Inbox,
    initial: Source,
    standings: str,
    counts: str,
    dimensions: Sequence[str] = DIMENSIONS,
    spec: TableSpec = CUSTOMERS,
) -> StreamingQuery:
    """Maintain customer counts per group from a stream of inserts, updates and deletes.

    ``standings`` is a state table holding only each key's dimensions and ordering columns. Deleted
    keys remain as tombstones so that an older change cannot reinsert them. The counts are updated
    incrementally from that table's changes and are never recomputed.
    """

    def select_state_columns(changes_df: DataFrame) -> DataFrame:
        is_deleted = changes.is_delete().alias(IS_DELETED)
        return changes_df.select(
            *spec.keys, *dimensions, spec.order, *changes.PRECEDENCE, is_deleted
        )

    def update_state_and_counts(micro_batch: MicroBatch) -> None:
        _upsert_latest(micro_batch, standings, spec, keep_changes=True)
        adjust_counts(spark, standings, counts, dimensions=dimensions)

    state_table = VersionedTable(spark, standings)
    if state_table.latest() is None:
        with open_batch(spark, initial, spec.columns) as (
            initial_df,
            rejection_details,
        ):
            state_table.write(
                select_state_columns(changes.snapshot_to_changes(initial_df, spec)),
                keys=spec.keys,
                details=rejection_details,
            )
    if VersionedTable(spark, counts).latest() is None:
        count_groups(spark, state_table, counts, dimensions)
    feed_df = inbox.landed_rows(spark, spec.changes)
    return inbox.follow(
        select_state_columns(changes.standardise_valid_changes(feed_df, spec)),
        update_state_and_counts,
    )
