"""Queries that build Silver and report how cleaning affects the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terrace.customers import CUSTOMERS
from terrace.operators.cleanse import reconcile_row_counts
from terrace.operators.dedupe import repeated_keys
from terrace.operators.profile import profile_columns
from terrace.plans import silver
from terrace.queries.common import (
    CHANGES,
    EXTRACT,
    INCREMENT,
    REFRESH,
    RUN_TIME,
    UPSERTS,
    load,
    get_table_path,
    create_temp_warehouse,
)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest row with a key and an email, standardised and timestamped."""
    warehouse = create_temp_warehouse(spark)
    return silver.load_silver(
        spark, get_table_path(data_dir, EXTRACT), warehouse.silver, RUN_TIME
    ).rows


def versioned_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and publish it as the first version of a versioned table."""
    warehouse = create_temp_warehouse(spark)
    silver.load_silver(
        spark, get_table_path(data_dir, EXTRACT), warehouse.silver, RUN_TIME
    )
    result = silver.publish_silver(spark, warehouse.silver, warehouse.versioned_silver)
    version = lit(result.counts["table_version"]).cast("bigint")
    return result.rows.withColumn("table_version", version)


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental feed into Silver and return the latest row for each customer."""
    warehouse = create_temp_warehouse(spark)
    silver.load_silver(
        spark, get_table_path(data_dir, EXTRACT), warehouse.silver, RUN_TIME
    )
    return silver.fold_increment(
        spark, warehouse.silver, get_table_path(data_dir, INCREMENT), RUN_TIME
    ).rows


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base load record with at least one copy dropped by cleaning, and the reason."""
    warehouse = create_temp_warehouse(spark)
    dropped_df = silver.quarantine_dropped(
        spark, get_table_path(data_dir, EXTRACT), warehouse.quarantine
    ).rows
    return dropped_df.select(
        "record_id", "customer_id", "reason", "dropped_rows", "kept_record_id"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each base load column: null, distinct, blank and padded counts, and max length."""
    return profile_columns(load(spark, data_dir, EXTRACT), list(CUSTOMERS.columns))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the base load and whether the timestamp alone resolves them."""
    return repeated_keys(load(spark, data_dir, EXTRACT), CUSTOMERS)


def layer_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row count against its rejected, duplicate, superseded and kept rows."""
    specs = dict.fromkeys((EXTRACT, INCREMENT, UPSERTS, REFRESH), CUSTOMERS)
    specs[CHANGES] = CUSTOMERS.changes
    return reconcile_row_counts(
        {feed: (load(spark, data_dir, feed), spec) for feed, spec in specs.items()}
    )
