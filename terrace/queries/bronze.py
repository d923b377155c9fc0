"""Queries on the source CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from terrace.plans import bronze
from terrace.plans.merges import merge_csv_files
from terrace.plans.tables import create_table
from terrace.queries.common import (
    CSV_LINES,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)


def source_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's columns, inferred types and null counts before ingestion."""
    return bronze.profile_source(spark, get_table_path(data_dir, CSV_LINES)).rows


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed but uncleaned rows into Bronze from every file with the customer header."""
    warehouse = create_temp_warehouse(spark)
    source_path = get_table_path(data_dir, CSV_LINES)
    return bronze.ingest_bronze(
        spark, source_path, warehouse.bronze, warehouse.file_report
    ).rows


def bronze_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every file with the key column, evolving the Bronze schema to add ``loyalty_tier``."""
    warehouse = create_temp_warehouse(spark)
    source_path = get_table_path(data_dir, CSV_LINES)
    new_columns = {"loyalty_tier": "string"}
    return bronze.ingest_drifted(
        spark, source_path, warehouse.bronze, warehouse.path("drift"), new_columns
    ).rows


def csv_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with the wrong number of fields or an unparseable ID, date or timestamp."""
    warehouse = create_temp_warehouse(spark)
    return bronze.quarantine_faulty_lines(
        spark, get_table_path(data_dir, CSV_LINES), warehouse.quarantine
    ).rows


def schema_checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish files to an empty customer table and return each file's schema validation result."""
    warehouse = create_temp_warehouse(spark)
    create_table(spark, warehouse.bronze, without_key=True)
    source_path = get_table_path(data_dir, CSV_LINES)
    return bronze.publish_conforming(
        spark, source_path, warehouse.bronze, warehouse.path("verdicts")
    ).rows.select(
        "file_id",
        *(
            array_size(name).alias(f"{name}_columns")
            for name in ("missing", "unexpected", "mistyped")
        ),
        "accepted",
        when(col("accepted"), col("row_count")).otherwise(0).alias("rows_published"),
    )


def csv_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV files into Silver and count unparseable values and row outcomes per file."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    source_path = get_table_path(data_dir, CSV_LINES)
    return merge_csv_files(
        spark, warehouse.versioned_silver, source_path, warehouse.file_report
    ).rows.selectExpr(
        "file_id",
        "accepted",
        "row_count",
        "lost_customer_id AS lost_customer_ids",
        "lost_signup_date AS lost_signup_dates",
        "lost_updated_at AS lost_times",
        *(
            f"{outcome}_rows"
            for outcome in ("rejected", "superseded", "ignored", "inserted", "updated")
        ),
        "applied_with_loss",
        "unapplied_with_loss",
    )
