"""Queries that merge upserts and CDC records into Silver."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from terrace.customers import CUSTOMERS
from terrace.functions.comparison import map_lookup
from terrace.operators import merge
from terrace.operators.changes import net_changes
from terrace.operators.cleanse import clean
from terrace.operators.feed_health import get_delivery_dates
from terrace.plans import backfill, backlog, merges
from terrace.queries.common import (
    CHANGES,
    EXTRACT,
    INCREMENT,
    REFRESH,
    RUN_TIME,
    UPSERTS,
    read_cleaned_extract,
    load,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.inputs import day_by_day
from terrace.sources.table_merge import read_with_actions
from terrace.sources.versioned import VersionedTable

_IS_LATE_ARRIVAL = "batch_date = DATE '2026-09-08' AND updated_at >= TIMESTAMP_NTZ '2026-09-08 12:00:00'"
_CORRECTION_TYPES = {
    merge.INSERT: "added",
    merge.DELETE: "removed",
    merge.UPDATE: "changed",
    merge.KEEP: "none",
}


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all upserts into Silver in one batch: insert new customers, update from newer rows."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return merges.merge_upserts(
        spark, warehouse.versioned_silver, get_table_path(data_dir, UPSERTS)
    ).rows


def merge_unclean_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental batch into the raw base load, which has null and duplicate keys."""
    target_table = VersionedTable(spark, create_temp_warehouse(spark).path("inherited"))
    target_table.write(load(spark, data_dir, EXTRACT).select(*CUSTOMERS.columns))
    batch = read_cleaned_extract(spark, data_dir, INCREMENT)
    merges.merge_upserts(
        spark, target_table, batch, refuse_repeats=True, keep_changes=True
    )
    return read_with_actions(target_table, target_table.commit_of())


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to Silver in one batch, using the latest change per customer."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return merges.apply_changes(
        spark, warehouse.versioned_silver, get_table_path(data_dir, CHANGES)
    ).rows


def cdc_strict_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``cdc_apply``, but treat blank emails as null and ignore stale deletes."""
    strict_spec = replace(CUSTOMERS, blank_is_null=True)
    silver = create_warehouse_with_silver(spark, data_dir, strict_spec).versioned_silver
    changes_path = get_table_path(data_dir, CHANGES)
    return merges.apply_changes(
        spark, silver, changes_path, guard_deletes=True, spec=strict_spec
    ).rows


def cdc_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed with soft deletes, retaining each customer's last written values."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return merges.apply_soft_deletes(
        spark, warehouse.versioned_silver, get_table_path(data_dir, CHANGES)
    ).rows


def cdc_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after replaying every CDC event in arrival order."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return merges.replay_changes(
        spark, warehouse.versioned_silver, get_table_path(data_dir, CHANGES)
    ).rows


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CDC records and return them with their rejection reasons."""
    warehouse = create_temp_warehouse(spark)
    return merges.quarantine_changes(
        spark, get_table_path(data_dir, CHANGES), warehouse.quarantine
    ).rows.select(
        "record_id",
        "batch_date",
        "customer_id",
        "operation",
        "email",
        "updated_at",
        "reason",
    )


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the CDC feed to one valid, standardised change per customer."""
    return net_changes(load(spark, data_dir, CHANGES), CUSTOMERS)


def cdc_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``cdc_apply``, reporting each customer's merge action or why a change is ignored."""
    batch = clean(load(spark, data_dir, CHANGES), CUSTOMERS.changes)
    return merge.explain_changes(
        read_cleaned_extract(spark, data_dir), batch, CUSTOMERS
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes between the base load and the later full extract."""
    old_path = get_table_path(data_dir, EXTRACT)
    new_path = get_table_path(data_dir, REFRESH)
    return merges.derive_changes(
        spark, old_path, new_path, create_temp_warehouse(spark).path("changes")
    ).rows


def cdc_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to Silver in daily batches and return each day's audit metrics."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    changes_path = get_table_path(data_dir, CHANGES)
    audit_log = backlog.catch_up_changes(
        spark, warehouse.versioned_silver, changes_path, warehouse.audit_log, RUN_TIME
    ).rows
    return audit_log.select(
        "batch_date",
        "table_version",
        "source_count",
        col("insert_count").alias("inserted"),
        col("update_count").alias("updated"),
        col("delete_count").alias("deleted"),
        col("ignored_count").alias("ignored"),
        col("target_before_count").alias("rows_before"),
        col("target_after_count").alias("rows_after"),
    )


def watermark_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load upserts above a high-water mark and report loaded and skipped row counts per day."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return backlog.load_above_watermark(
        spark, warehouse.versioned_silver, get_table_path(data_dir, UPSERTS)
    ).rows


def cdc_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one afternoon's late changes and label each Silver row with its ``correction``."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    changes = load(spark, data_dir, CHANGES)
    silver = VersionedTable(spark, warehouse.versioned_silver)
    landing_path = warehouse.landed_changes
    backfill.store_deliveries(
        spark, changes.where(f"({_IS_LATE_ARRIVAL}) IS NOT TRUE"), landing_path
    )
    backlog.catch_up_changes(spark, silver, landing_path, warehouse.audit_log, RUN_TIME)
    before_backfill = silver.read()
    backfill.backfill_changes(
        spark,
        silver,
        landing_path,
        changes.where(_IS_LATE_ARRIVAL),
        warehouse.audit_log,
        RUN_TIME,
    )
    backlog.catch_up_changes(spark, silver, landing_path, warehouse.audit_log, RUN_TIME)
    diff = merge.diff_snapshots(before_backfill, silver.read(), CUSTOMERS.keys).select(
        coalesce("new", "old").alias("row"),
        map_lookup(col(merge.ACTION), _CORRECTION_TYPES).alias("correction"),
    )
    return diff.select("row.*", "correction")


def soft_delete_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily CDC batches with soft deletes, then merge all upserts as a late batch."""
    silver = create_warehouse_with_silver(spark, data_dir).versioned_silver
    changes = load(spark, data_dir, CHANGES)
    with day_by_day(changes, get_delivery_dates(changes)) as daily_batches:
        first_batch, *remaining_batches = daily_batches or [changes]
        merges.apply_soft_deletes(spark, silver, first_batch)
        for batch in remaining_batches:
            merges.apply_changes(spark, silver, batch)
    return merges.merge_upserts(spark, silver, get_table_path(data_dir, UPSERTS)).rows
