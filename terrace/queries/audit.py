"""Reconciliation and audit log queries."""

from pyspark.sql import DataFrame, SparkSession

from terrace.customers import CUSTOMERS
from terrace.operators import merge, run_history
from terrace.operators.cleanse import clean, valid_rows
from terrace.operators.reconcile import find_row_differences
from terrace.plans import audit
from terrace.plans.merges import apply_changes
from terrace.queries.common import (
    CHANGES,
    EXTRACT,
    INCREMENT,
    REFRESH,
    RUN_AUDIT,
    RUN_TIME,
    UPSERTS,
    read_cleaned_extract,
    load,
    get_table_path,
    create_warehouse_with_silver,
)


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record reconciling the CDC batch's declared operations against Silver."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    cdc_df = load(spark, data_dir, CHANGES)
    apply_changes(spark, warehouse.versioned_silver, cdc_df)
    audit_df = audit.audit_declared(
        spark, warehouse.versioned_silver, cdc_df, warehouse.audit_log, RUN_TIME
    ).rows
    return audit_df.select(*audit.RUN_COLUMNS)


def applied_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record reconciling every row of the CDC batch by its merge outcome."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    apply_changes(spark, warehouse.versioned_silver, get_table_path(data_dir, CHANGES))
    return audit.audit_applied(
        spark, warehouse.versioned_silver, warehouse.audit_log, RUN_TIME
    ).rows.select(
        "source_count",
        "invalid_count",
        "superseded_count",
        "ignored_count",
        "insert_count",
        "update_count",
        "delete_count",
        "target_before_count",
        "target_after_count",
        "expected_target_after_count",
        "reconciliation_status",
    )


def source_target_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that differ between a fresh full extract and Silver with all feeds applied."""
    valid_dfs = (
        valid_rows(load(spark, data_dir, feed), CUSTOMERS)
        for feed in (EXTRACT, INCREMENT)
    )
    target_df = merge.upsert_by_union(*valid_dfs, CUSTOMERS)
    for feed, spec in ((UPSERTS, CUSTOMERS), (CHANGES, CUSTOMERS.changes)):
        batch_df = clean(load(spark, data_dir, feed), spec)
        target_df = merge.apply_batch(
            target_df, batch_df, merge.MergeRules.newer_wins(spec)
        )
    return find_row_differences(
        read_cleaned_extract(spark, data_dir, REFRESH), target_df, CUSTOMERS
    )


def audit_log_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 runs of each job."""
    return run_history.get_latest_runs(load(spark, data_dir, RUN_AUDIT))


def audit_log_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs preceded by an unaudited change to the target's row count."""
    return run_history.find_continuity_breaks(load(spark, data_dir, RUN_AUDIT))


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed runs with its causes and recovery time."""
    return run_history.find_failure_streaks(load(spark, data_dir, RUN_AUDIT))


def audit_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose batch size was over three times, or under a third of, the recent median."""
    return run_history.find_volume_anomalies(load(spark, data_dir, RUN_AUDIT))


def audit_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's health. Stopped jobs log no failures, so only this query detects them."""
    return run_history.summarize_job_health(load(spark, data_dir, RUN_AUDIT))
