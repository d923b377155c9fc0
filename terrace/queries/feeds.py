"""Queries that derive history from the CDC feed and monitor the feed's health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from terrace.customers import ACTIVE, CUSTOMERS
from terrace.operators import feed_health, history, profile
from terrace.operators.cleanse import is_valid
from terrace.plans import feeds
from terrace.queries.common import (
    CHANGES,
    EXTRACT,
    read_cleaned_extract,
    load,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.table_merge import read_with_actions
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE

# Flag customers with this share of the CDC feed as hot keys before they cause data skew.
HOT_KEY_MIN_SHARE = 0.0015


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the initial load and all changes."""
    silver_df = read_cleaned_extract(spark, data_dir)
    cdc_path = get_table_path(data_dir, CHANGES)
    return feeds.publish_history(
        spark, silver_df, cdc_path, create_temp_warehouse(spark).path("history")
    ).rows


def customer_history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest daily batch into the history and return each period with its ``action``."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    cdc_df = load(spark, data_dir, CHANGES)
    history_table = VersionedTable(spark, warehouse.path("history"))
    is_latest_batch = col(BATCH_DATE).isin(feed_health.get_delivery_dates(cdc_df)[-1:])
    feeds.publish_history(
        spark, warehouse.versioned_silver, cdc_df.where(~is_latest_batch), history_table
    )
    feeds.update_history(
        spark,
        warehouse.versioned_silver,
        cdc_df,
        cdc_df.where(is_latest_batch),
        history_table,
    )
    return read_with_actions(history_table, history_table.commit_of())


def cdc_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover changes rejected for a null email, using the customer's email as of each change."""
    silver_df = read_cleaned_extract(spark, data_dir)
    cdc_path = get_table_path(data_dir, CHANGES)
    return feeds.recover_rejected(
        spark, silver_df, cdc_path, create_temp_warehouse(spark).path("recovered")
    ).rows


def daily_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active customers per state as of the end of each batch date."""
    cdc_df = load(spark, data_dir, CHANGES)
    batch_dates = feed_health.get_delivery_dates(cdc_df)
    count_conditions = {
        "customer_count": lit(True),
        "active_count": col("status") == ACTIVE,
    }
    silver_df = read_cleaned_extract(spark, data_dir)
    return history.counts_as_of(
        silver_df, cdc_df, CUSTOMERS, batch_dates, ["state"], count_conditions
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily status transitions, such as deactivations and reactivations."""
    transitions_df = history.count_transitions(
        load(spark, data_dir, CHANGES), CUSTOMERS, "status"
    )
    return transitions_df.withColumnRenamed("key_count", "customer_count")


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that change or null out each column, as well as no-op updates."""
    return history.count_column_changes(load(spark, data_dir, CHANGES), CUSTOMERS)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-arrival and out-of-order metrics for each batch date."""
    return feed_health.compute_lateness_metrics(
        load(spark, data_dir, CHANGES), CUSTOMERS
    )


def cdc_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that violate a customer's lifecycle, suggesting missing or replayed records."""
    existing_df = load(spark, data_dir, EXTRACT).where(is_valid(CUSTOMERS))
    return feed_health.find_lifecycle_violations(
        existing_df, load(spark, data_dir, CHANGES), CUSTOMERS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column for each CDC batch date."""
    cdc_df = load(spark, data_dir, CHANGES)
    return profile.estimate_distinct(cdc_df, list(CUSTOMERS.columns), by=[BATCH_DATE])


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct counts of changed customers."""
    summaries_path = create_temp_warehouse(spark).path("daily_summaries")
    summaries_df = feeds.summarise_days(
        spark, get_table_path(data_dir, CHANGES), summaries_path
    ).rows
    window_days = {
        "day_customers": 1,
        "three_day_customers": 3,
        "total_customers": None,
    }
    estimates_df = profile.estimate_rolling_distinct(
        summaries_df, BATCH_DATE, window_days
    )
    return estimates_df.select(
        BATCH_DATE, col("row_count").alias("change_rows"), *window_days
    )


def hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers with a disproportionate share of the CDC feed."""
    hot_keys_df = profile.find_frequent_values(
        load(spark, data_dir, CHANGES), "customer_id", HOT_KEY_MIN_SHARE
    )
    return hot_keys_df.withColumnRenamed("row_count", "estimated_rows")
