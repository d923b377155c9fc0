"""Reconcile a target table against its sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    size,
    when,
)

from terrace.functions.comparison import check_status, map_lookup
from terrace.functions.names import quoted
from terrace.operators import merge
from terrace.operators.cleanse import is_valid, get_latest_valid_rows
from terrace.spec import DELETE_CODE, INSERT_CODE, OPERATION, UPDATE_CODE, TableSpec

_DIFFERENCE_TYPES = {
    merge.INSERT: "missing_in_target",
    merge.DELETE: "missing_in_source",
    merge.UPDATE: "different",
}


def count_raw_operations(cdc_df: DataFrame) -> DataFrame:
    """Return one row of total and per-operation counts for an uncleaned CDC batch, in one scan."""
    operation = col(OPERATION)
    return cdc_df.agg(
        count("*").alias("source_count"),
        count_if(operation == INSERT_CODE).alias("insert_count"),
        count_if(operation == UPDATE_CODE).alias("update_count"),
        count_if(operation == DELETE_CODE).alias("delete_count"),
    )


def reconcile_counts(counts: DataFrame, rows_before: int, rows_after: int) -> DataFrame:
    """Check that the insert and delete counts explain the change in the target's row count."""
    with_target_counts = counts.selectExpr(
        "*",
        f"{rows_before}L AS target_before_count",
        f"{rows_after}L AS target_after_count",
        f"{rows_before}L + insert_count - delete_count AS expected_target_after_count",
    )
    is_reconciled = expr("expected_target_after_count = target_after_count")
    return with_target_counts.withColumn(
        "reconciliation_status", check_status(is_reconciled)
    )


def count_row_outcomes(
    batch_df: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    by: str,
    lost_fields_column: str,
) -> DataFrame:
    """Count the rows of a merged upsert batch by outcome, for each value of ``by``.

    Args:
        changes: The change feed of the merge.
        lost_fields_column: An array column naming the fields whose values were lost before
            the merge.
    """
    has_lost_values = size(lost_fields_column) > 0
    non_string_columns = [
        name for name, sql_type in spec.columns.items() if sql_type != "string"
    ]
    totals = batch_df.groupBy(by).agg(
        count("*").alias("row_count"),
        *(
            count_if(array_contains(lost_fields_column, name)).alias(f"lost_{name}")
            for name in non_string_columns
        ),
        count_if(~is_valid(spec)).alias("rejected_rows"),
        count_if(has_lost_values).alias("_with_loss"),
    )
    change_type = col(merge.CHANGE_TYPE)
    post_images = changes.where(change_type.isin(*merge.POST_IMAGE_TYPES)).select(
        *spec.keys, change_type
    )
    latest_df = get_latest_valid_rows(batch_df, spec).join(
        post_images, list(spec.keys), "left"
    )
    outcome_counts = latest_df.groupBy(by).agg(
        count("*").alias("_won"),
        count_if(change_type.isNull()).alias("ignored_rows"),
        count_if(change_type == merge.INSERTED).alias("inserted_rows"),
        count_if(change_type == merge.AFTER_UPDATE).alias("updated_rows"),
        count_if(change_type.isNotNull() & has_lost_values).alias("applied_with_loss"),
    )
    joined_df = totals.join(outcome_counts, by, "left").fillna(0)
    return joined_df.selectExpr(
        "* EXCEPT (_won, _with_loss)",
        "row_count - rejected_rows - _won AS superseded_rows",
        "_with_loss - applied_with_loss AS unapplied_with_loss",
    )


def find_row_differences(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compare two cleaned tables and return each mismatched key with its differing columns."""
    action = col(merge.ACTION)
    differing_columns = (
        when(expr(f"NOT old.{quoted(n)} <=> new.{quoted(n)}"), n) for n in spec.columns
    )
    diff_df = merge.diff_snapshots(target.select(*spec.columns), source, spec.keys)
    return diff_df.where(action != merge.KEEP).select(
        *spec.keys,
        map_lookup(action, _DIFFERENCE_TYPES).alias("finding"),
        when(action == merge.UPDATE, concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
        col("new")[spec.order].alias(f"source_{spec.order}"),
        col("old")[spec.order].alias(f"target_{spec.order}"),
    )


def count_orphans(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return a one-row referential integrity summary for two single-column DataFrames of keys.

    Both sides are aggregated per key before the shuffle, so a hot key costs one row per task.
    """
    children = child_keys.toDF("key").selectExpr(
        "key", "1 AS children", "false AS is_known"
    )
    parents = parent_keys.toDF("key").selectExpr(
        "key", "0 AS children", "true AS is_known"
    )
    key_counts = (
        children.unionByName(parents)
        .groupBy("key")
        .agg(expr("sum(children) AS children"), expr("bool_or(is_known) AS is_known"))
    )
    is_orphan = "key IS NOT NULL AND NOT is_known"
    totals = key_counts.selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        f"coalesce(sum(children) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
        "count_if(key IS NOT NULL AND children = 0) AS childless_keys",
    )
    return totals.withColumn("check_status", check_status(col("orphan_rows") == 0))
