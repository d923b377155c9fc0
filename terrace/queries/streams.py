"""Queries that backfill the streaming jobs from stored feeds, restarting each job mid-backfill."""

from pyspark.sql import DataFrame, SparkSession

from terrace.customers import CUSTOMERS
from terrace.plans.warehouse import Warehouse
from terrace.queries.common import (
    CHANGES,
    CSV_LINES,
    UPSERTS,
    read_cleaned_extract,
    load,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE
from terrace.streaming import change_log, tables
from terrace.streaming.bronze import stream_bronze
from terrace.streaming.inbox import Inbox, backfill


def _create_inbox(warehouse: Warehouse) -> Inbox:
    return Inbox(warehouse.path("inbox"), warehouse.path("checkpoint"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze by appending each CSV file exactly once as it arrives."""
    warehouse = create_temp_warehouse(spark)
    backfill(
        load(spark, data_dir, CSV_LINES),
        "file_id",
        _create_inbox(warehouse),
        lambda source: stream_bronze(
            spark,
            source,
            warehouse.bronze,
            warehouse.path("files"),
            numbered_lines=True,
        ),
    )
    return VersionedTable(spark, warehouse.bronze).read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts into Silver with no cutoff for late-arriving rows."""
    warehouse = create_temp_warehouse(spark)
    initial_df = read_cleaned_extract(spark, data_dir)
    backfill(
        load(spark, data_dir, UPSERTS),
        BATCH_DATE,
        _create_inbox(warehouse),
        lambda source: tables.stream_upserts(
            spark, source, initial_df, warehouse.silver
        ),
    )
    return VersionedTable(spark, warehouse.silver).read().select(*CUSTOMERS.columns)


def stream_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after applying the CDC stream one batch at a time."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    backfill(
        load(spark, data_dir, CHANGES),
        BATCH_DATE,
        _create_inbox(warehouse),
        lambda source: tables.stream_changes(spark, source, warehouse.versioned_silver),
    )
    return VersionedTable(spark, warehouse.versioned_silver).read()


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once CDC stream into a log with one row per valid change."""
    warehouse = create_temp_warehouse(spark)
    log_path = warehouse.path("change_log")
    backfill(
        load(spark, data_dir, CHANGES),
        BATCH_DATE,
        _create_inbox(warehouse),
        lambda source: change_log.stream_distinct_changes(spark, source, log_path),
    )
    return VersionedTable(spark, log_path).read().drop(change_log.CHANGE_DATE)


def stream_hourly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per hour, excluding changes over two days late."""
    warehouse = create_temp_warehouse(spark)
    hourly_path, excluded_path, counted_ids_path = map(
        warehouse.path, ("hourly", "set_aside", "counted_ids")
    )
    backfill(
        load(spark, data_dir, CHANGES),
        BATCH_DATE,
        _create_inbox(warehouse),
        lambda source: change_log.stream_hourly_counts(
            spark, source, hourly_path, excluded_path, counted_ids_path
        ),
    )
    return VersionedTable(spark, hourly_path).read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain customer counts by city, state and status from the CDC stream."""
    warehouse = create_temp_warehouse(spark)
    initial_df = read_cleaned_extract(spark, data_dir)
    state_path = warehouse.path("standings")
    backfill(
        load(spark, data_dir, CHANGES),
        BATCH_DATE,
        _create_inbox(warehouse),
        lambda source: tables.stream_counts(
            spark, source, initial_df, state_path, warehouse.gold_counts
        ),
    )
    return VersionedTable(spark, warehouse.gold_counts).read()
