"""Mapping from queries to the reference SQL that defines their expected results."""

from terrace.queries import (
    audit,
    audit_sql,
    bronze,
    bronze_sql,
    feeds,
    feeds_sql,
    gold,
    gold_sql,
    marts,
    marts_sql,
    master_data,
    master_data_sql,
    merges,
    merges_sql,
    other_entities,
    other_entities_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
)

REFERENCE_SQL_BY_QUERY = {
    bronze.source_schema_profile: bronze_sql.INFERRED_SCHEMAS,
    bronze.bronze_ingest: bronze_sql.BRONZE_ROWS,
    bronze.bronze_drift_ingest: bronze_sql.WIDENED_BRONZE_ROWS,
    bronze.csv_line_faults: bronze_sql.LINE_ERRORS,
    bronze.schema_checked_publish: bronze_sql.FILE_VALIDATION_RESULTS,
    silver.silver_load: silver_sql.SILVER_WITH_PROCESSED_AT,
    silver.versioned_silver_load: silver_sql.FIRST_SILVER_VERSION,
    silver.incremental_upsert: silver_sql.SILVER_WITH_INCREMENT,
    silver.silver_quarantine: silver_sql.DROPPED_RECORDS,
    silver.column_profile: silver_sql.COLUMN_PROFILE,
    silver.duplicate_keys: silver_sql.DUPLICATE_KEYS,
    silver.layer_row_balance: silver_sql.ROW_COUNT_RECONCILIATION,
    merges.merge_upsert: merges_sql.SILVER_AFTER_UPSERTS,
    merges.merge_unclean_target: merges_sql.MERGED_RAW_EXTRACT,
    merges.cdc_apply: merges_sql.SILVER_AFTER_CHANGES,
    merges.cdc_strict_apply: merges_sql.SILVER_AFTER_STRICT_CHANGES,
    merges.cdc_soft_deletes: merges_sql.CUSTOMERS_WITH_SOFT_DELETES,
    merges.cdc_event_replay: merges_sql.REPLAYED_SILVER,
    merges.cdc_quarantine: merges_sql.INVALID_CHANGES,
    merges.cdc_net_changes: merges_sql.NET_CHANGES_WITH_COUNTS,
    merges.cdc_actions: merges_sql.CHANGE_ACTIONS,
    merges.snapshot_diff: merges_sql.EXTRACT_DIFFERENCES,
    merges.cdc_daily_catchup: merges_sql.DAILY_MERGE_COUNTS,
    merges.watermark_incremental_load: merges_sql.WATERMARK_PROGRESS,
    versions.version_history: versions_sql.COMMITS,
    versions.time_travel_read: versions_sql.SILVER_BEFORE_LAST_DAY,
    versions.version_change_feed: versions_sql.NET_ROW_CHANGES,
    versions.version_restore: versions_sql.RESTORED_SILVER,
    versions.customer_erasure: versions_sql.ERASED_ROWS,
    gold.gold_customers: gold_sql.GOLD_ROWS,
    gold.gated_gold_publish: gold_sql.VALID_GOLD_ROWS,
    gold.gold_incremental_refresh: gold_sql.REFRESHED_GOLD_ROWS,
    gold.gold_counts_maintenance: gold_sql.GROUP_MOVEMENTS,
    gold.gold_report_export: gold_sql.EXPORTED_ROWS,
    gold.gold_group_counts: gold_sql.GROUP_COUNTS,
    gold.gold_top_groups: gold_sql.LARGEST_GROUPS,
    gold.geography_rollup: gold_sql.GEOGRAPHY,
    gold.signup_cohorts: gold_sql.COHORTS,
    quality.quality_gate: quality_sql.SILVER_REPORT,
    quality.quality_by_batch: quality_sql.DAILY_REPORTS,
    quality.quality_failing_rows: quality_sql.RULE_VIOLATIONS,
    quality.delivery_drift: quality_sql.DAILY_DRIFT,
    quality.orphan_key_report: quality_sql.ORPHAN_COUNTS,
    audit.reconciliation_audit: audit_sql.DECLARED_RECONCILIATION,
    audit.applied_reconciliation: audit_sql.APPLIED_RECONCILIATION,
    audit.source_target_differences: audit_sql.ROW_DIFFERENCES,
    audit.audit_log_newest: audit_sql.NEWEST_RUNS,
    audit.audit_log_continuity: audit_sql.CONTINUITY_BREAKS,
    audit.audit_failure_streaks: audit_sql.FAILURE_STREAKS,
    audit.audit_volume_alerts: audit_sql.VOLUME_ALERTS,
    audit.audit_job_health: audit_sql.JOB_STATES,
    feeds.customer_history: feeds_sql.VALIDITY_PERIODS,
    feeds.customer_history_update: feeds_sql.UPDATED_PERIODS,
    feeds.cdc_quarantine_recovery: feeds_sql.RECOVERED_CHANGES,
    feeds.daily_customer_base: feeds_sql.CUSTOMERS_PER_DAY,
    feeds.status_transitions: feeds_sql.STATUS_TRANSITIONS,
    feeds.column_change_counts: feeds_sql.CHANGED_COLUMNS,
    feeds.late_changes: feeds_sql.LATENESS,
    feeds.cdc_sequence_faults: feeds_sql.LIFECYCLE_VIOLATIONS,
    runs.scheduled_run: runs_sql.TASK_RESULTS,
    runs.scheduled_run_restart: runs_sql.GOLD_FROM_FILES,
    runs.all_feeds_to_gold: runs_sql.GOLD_FROM_ALL_FEEDS,
    other_entities.events_latest_per_user: other_entities_sql.LATEST_EVENTS,
    other_entities.lineitem_composite_upsert: other_entities_sql.MERGED_LINE_ITEMS,
    other_entities.orders_rule_report: other_entities_sql.ORDER_RULE_RESULTS,
    streams.stream_bronze_ingest: bronze_sql.BRONZE_ROWS,
    streams.stream_silver_upsert: streams_sql.LATEST_CUSTOMERS,
    streams.stream_cdc_apply: streams_sql.SILVER_AFTER_DAILY_CHANGES,
    streams.stream_change_dedup: streams_sql.DISTINCT_CHANGES,
    streams.stream_hourly_operations: streams_sql.HOURLY_OPERATIONS,
    streams.stream_gold_counts: streams_sql.LIVE_GROUP_COUNTS,
    master_data.identity_clusters: master_data_sql.EMAIL_CLUSTERS,
    master_data.golden_customers: master_data_sql.GOLDEN_RECORDS,
    bronze.csv_merge_losses: bronze_sql.FILE_LOSSES_AND_OUTCOMES,
    merges.cdc_backfill: merges_sql.CORRECTED_SILVER,
    merges.soft_delete_merges: merges_sql.CUSTOMERS_AFTER_SOFT_DELETE_MERGES,
    runs.daily_gold_run: runs_sql.DAILY_GOLD_TRANSITIONS,
    marts.customer_order_mart: marts_sql.CUSTOMERS_WITH_ORDERS,
}
