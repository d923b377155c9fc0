"""Queries on the versions of Silver: history, time travel, change feed, restore and erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from terrace.customers import CUSTOMERS
from terrace.functions.comparison import map_lookup
from terrace.operators import merge
from terrace.operators.changes import is_delete
from terrace.operators.cleanse import clean
from terrace.plans.backlog import merge_daily_upserts
from terrace.plans.erasure import erase_customers
from terrace.plans.gold import publish_gold
from terrace.plans.merges import apply_changes, merge_upserts
from terrace.plans.silver import reload_from_extract
from terrace.queries.common import (
    AS_OF,
    CHANGES,
    EXTRACT,
    INCREMENT,
    MATCH_REVIEWS,
    REFRESH,
    RUN_TIME,
    UPSERTS,
    load,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.table_merge import changes_between
from terrace.sources.versioned import VersionedTable

_RESTORE_EFFECTS = {
    merge.INSERT: "reinstated",
    merge.UPDATE: "reverted",
    merge.KEEP: "untouched",
}


def _create_base_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, create_warehouse_with_silver(spark, data_dir).versioned_silver
    )


def _create_silver_after_both_feeds(
    spark: SparkSession, data_dir: str
) -> VersionedTable:
    silver = _create_base_silver(spark, data_dir)
    merge_upserts(spark, silver, get_table_path(data_dir, UPSERTS))
    apply_changes(spark, silver, get_table_path(data_dir, CHANGES))
    return silver


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's commit history after the base load, upserts, CDC feed and a full reload."""
    silver = _create_silver_after_both_feeds(spark, data_dir)
    reload_from_extract(spark, get_table_path(data_dir, REFRESH), silver)
    return silver.history().drop("committed_at", "details")


def time_travel_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily upserts, then read Silver as of the version before the last day's merge."""
    silver = _create_base_silver(spark, data_dir)
    merge_daily_upserts(spark, silver, get_table_path(data_dir, UPSERTS))
    version = silver.commit_of().base_version or 0
    return silver.read(version).withColumn("table_version", lit(version).cast("bigint"))


def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes from the base load to the version after upserts and CDC."""
    silver = _create_silver_after_both_feeds(spark, data_dir)
    return changes_between(silver, 0, silver.commit_of().version)


def version_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a CDC batch and return Silver with the restore's effect on each customer."""
    silver = _create_base_silver(spark, data_dir)
    apply_changes(spark, silver, get_table_path(data_dir, CHANGES))
    cdc_commit = silver.commit_of()
    restore_commit = silver.restore(cdc_commit.base_version)
    diff_df = merge.diff_snapshots(
        silver.read(cdc_commit.version), silver.read(), CUSTOMERS.keys
    )
    action = col(merge.ACTION)
    return diff_df.where(action != merge.DELETE).select(
        "new.*",
        lit(restore_commit.version).cast("bigint").alias("table_version"),
        map_lookup(action, _RESTORE_EFFECTS).alias("restore_effect"),
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers deleted at the source from every store and return row counts per store.

    The stores are copies of the source tables, two versions of Silver, and Gold. The originals
    are deleted once they have been rewritten without those customers.
    """
    warehouse = create_temp_warehouse(spark)
    feeds = (EXTRACT, INCREMENT, UPSERTS, CHANGES, REFRESH)
    subjects_df = clean(load(spark, data_dir, CHANGES), CUSTOMERS.changes).where(
        is_delete()
    )
    with ScratchDirectory(spark) as scratch:
        for name in (*feeds, MATCH_REVIEWS):
            VersionedTable(spark, scratch.path(name)).write(load(spark, data_dir, name))
        reload_from_extract(spark, scratch.path(EXTRACT), scratch.path("silver"))
        merge_upserts(spark, scratch.path("silver"), scratch.path(UPSERTS))
        publish_gold(spark, scratch.path("silver"), scratch.path("gold"), AS_OF)
        feed_paths = [scratch.path(name) for name in feeds]
        store_paths = [
            *feed_paths,
            *map(scratch.path, (MATCH_REVIEWS, "silver", "gold")),
        ]
        result = erase_customers(
            spark,
            subjects_df,
            store_paths,
            feed_paths,
            warehouse.root,
            warehouse.path("log"),
            RUN_TIME,
        )
    return result.rows.selectExpr(
        "if(store_name = 'silver', 'silver_v' || table_version, store_name) AS store_name",
        "rows_before",
        "erased_by_id",
        "erased_by_email",
        "rows_after",
    )
