"""Queries that run several layers end to end."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terrace.errors import RunCancelledError
from terrace.plans.daily_run import run_daily_changes
from terrace.plans.end_to_end import load_all_feeds, run_scheduled_load
from terrace.queries.common import (
    CHANGES,
    CSV_LINES,
    EXTRACT,
    INCREMENT,
    RUN_TIME,
    UPSERTS,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.versioned import VersionedTable


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the six tasks from raw CSV to audit; a failure skips later tasks."""
    root = create_temp_warehouse(spark).root
    return run_scheduled_load(
        spark, get_table_path(data_dir, CSV_LINES), root, RUN_TIME
    ).rows


def scheduled_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel a run mid-task, resume it and return the recovered Gold table.

    ``silver_versions`` shows that the interrupted write did not commit a version.
    """
    warehouse = create_temp_warehouse(spark)
    source_path = get_table_path(data_dir, CSV_LINES)
    with suppress(RunCancelledError):
        run_scheduled_load(
            spark,
            source_path,
            warehouse.root,
            RUN_TIME,
            lambda task: task == "versioned_silver_load",
        )
    run_scheduled_load(spark, source_path, warehouse.root, RUN_TIME)
    version_count = (
        VersionedTable(spark, warehouse.versioned_silver).commit_of().version + 1
    )
    gold_df = VersionedTable(spark, warehouse.gold).read()
    return gold_df.withColumn("silver_versions", lit(version_count).cast("bigint"))


def all_feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after applying the base load, increment, upserts and CDC feed in order."""
    feed_paths = (
        get_table_path(data_dir, feed)
        for feed in (EXTRACT, INCREMENT, UPSERTS, CHANGES)
    )
    return load_all_feeds(
        spark, *feed_paths, create_temp_warehouse(spark).root, RUN_TIME
    ).rows


def daily_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily CDC batches through all layers and report row counts and Gold changes per day."""
    root = create_warehouse_with_silver(spark, data_dir).root
    return run_daily_changes(
        spark, get_table_path(data_dir, CHANGES), root, RUN_TIME
    ).rows
