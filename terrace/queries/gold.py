"""Queries that publish Gold and report from it."""

from pyspark.sql import DataFrame, SparkSession

from terrace.customers import DIMENSIONS
from terrace.operators import groups
from terrace.operators.gold import (
    CUSTOMER_COUNT,
    age_percentiles,
    aggregate_signup_cohorts,
    rollup_by_geography,
    to_gold,
)
from terrace.plans import gold
from terrace.plans.merges import apply_changes
from terrace.queries.common import (
    AS_OF,
    CHANGES,
    RUN_TIME,
    read_cleaned_extract,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.csv_export import CsvExport
from terrace.sources.table_merge import read_with_actions
from terrace.sources.versioned import VersionedTable


def _build_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_gold(read_cleaned_extract(spark, data_dir), AS_OF)


def gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold from Silver, adding full name, signup year, account age and an active flag."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return gold.publish_gold(
        spark, warehouse.versioned_silver, warehouse.gold, AS_OF, warehouse.gold_counts
    ).rows


def gated_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold once it passes the quality gate, excluding customers that fail a check."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    audit_paths = warehouse.quarantine, warehouse.quality_reports, warehouse.audit_log
    result = gold.publish_gold_gated(
        spark, warehouse.versioned_silver, warehouse.gold, *audit_paths, RUN_TIME
    )
    return result.enforce().rows


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh Gold from Silver's changes and return each row with its action."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    gold_table = VersionedTable(spark, warehouse.gold)
    gold.publish_gold(spark, warehouse.versioned_silver, gold_table, AS_OF)
    apply_changes(
        spark,
        warehouse.versioned_silver,
        get_table_path(data_dir, CHANGES),
        keep_changes=True,
    )
    gold.refresh_gold(spark, warehouse.versioned_silver, gold_table)
    return read_with_actions(gold_table, gold_table.commit_of()).withColumnRenamed(
        "action", "refresh_action"
    )


def gold_counts_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored counts after the CDC batch and return entries and exits per group."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    movements_table = VersionedTable(spark, warehouse.path("group_movements"))
    gold.count_groups(spark, warehouse.versioned_silver, warehouse.gold_counts)
    apply_changes(
        spark,
        warehouse.versioned_silver,
        get_table_path(data_dir, CHANGES),
        keep_changes=True,
    )
    gold.adjust_counts(
        spark, warehouse.versioned_silver, warehouse.gold_counts, movements_table
    )
    return movements_table.read()


def gold_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to sorted CSV files and read them back with each row's position."""
    export_path = create_temp_warehouse(spark).path("export")
    gold.export_gold(spark, _build_gold_rows(spark, data_dir), export_path)
    return CsvExport(spark, export_path).read_numbered()


def gold_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city, per state and per status."""
    return groups.group_counts(
        _build_gold_rows(spark, data_dir), DIMENSIONS, CUSTOMER_COUNT
    )


def gold_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities, states and statuses by customer count."""
    return groups.largest_groups(
        gold_group_counts(spark, data_dir), CUSTOMER_COUNT, limit=20
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer count, active share and mean account age by country, state and city."""
    return rollup_by_geography(_build_gold_rows(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active customers by country and signup year."""
    return aggregate_signup_cohorts(_build_gold_rows(spark, data_dir))


def approx_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate account age percentiles by country and active flag."""
    return age_percentiles(_build_gold_rows(spark, data_dir))
