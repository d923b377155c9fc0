"""Strategies for applying a change data capture (CDC) feed, other than a plain merge.

``spec`` always describes the target table. The raw feed has its columns plus an operation code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, max_by, struct, when

from terrace.functions.names import listed, quoted
from terrace.operators.cleanse import is_valid, get_latest_valid_rows, valid_rows
from terrace.operators.dedupe import first_per_key
from terrace.operators.merge import compact_change_feeds
from terrace.operators.skew import find_hot_keys
from terrace.spec import (
    DELETE_CODE,
    DELETED_AT,
    INSERT_CODE,
    IS_DELETED,
    OPERATION,
    RECORD_ID,
    TableSpec,
)

IS_STORED = "is_stored"

# Tie-breakers for equal timestamps: prefer the existing table row, then the last change to arrive.
PRECEDENCE = (IS_STORED, RECORD_ID)


def is_delete() -> Column:
    return col(OPERATION) == DELETE_CODE


def snapshot_to_changes(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert a table snapshot to insert changes with null record ids."""
    return table.select(
        *spec.columns,
        lit(INSERT_CODE).alias(OPERATION),
        lit(True).alias(IS_STORED),
        lit(None).cast("bigint").alias(RECORD_ID),
    )


def standardise_valid_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the feed's valid changes, standardised, with the schema of ``snapshot_to_changes``."""
    changes_df = valid_rows(feed, spec.changes)
    return changes_df.select(
        *spec.changes.columns, lit(False).alias(IS_STORED), RECORD_ID
    )


def union_snapshot_and_changes(
    table: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Union the table snapshot with the feed's valid changes."""
    return snapshot_to_changes(table, spec).unionByName(
        standardise_valid_changes(feed, spec)
    )


def net_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's latest valid change, with its number of changes in ``change_count``.

    Full rows are reduced to one per key before the shuffle, and the count shuffles only ids.
    Both sides end up partitioned by key, so the join needs no further shuffle.
    """
    latest_df = get_latest_valid_rows(feed, spec.changes)
    counts_df = (
        feed.where(is_valid(spec.changes))
        .groupBy(*spec.keys)
        .agg(count_distinct(RECORD_ID).alias("change_count"))
    )
    joined_df = latest_df.join(counts_df, list(spec.keys))
    return joined_df.select(RECORD_ID, *spec.changes.columns, "change_count")


def soft_delete_defaults(spec: TableSpec) -> dict[str, Column]:
    """Return the soft-delete column values for an active row."""
    return {
        IS_DELETED: lit(False),
        DELETED_AT: lit(None).cast(spec.columns[spec.order]),
    }


def soft_delete(table: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's latest upserted values, flagged ``is_deleted`` if a newer delete exists.

    Changes are ordered by event time, so a late-arriving change cannot restore a deleted row.
    ``table`` may be a previous result of this function, in which case its deletes still apply.
    """
    changes_df = union_snapshot_and_changes(table, feed, spec)
    if IS_DELETED in table.columns:
        tombstones_df = table.where(IS_DELETED).withColumn(spec.order, col(DELETED_AT))
        deletes_df = snapshot_to_changes(tombstones_df, spec).withColumn(
            OPERATION, lit(DELETE_CODE)
        )
        changes_df = changes_df.unionByName(deletes_df)
    sort_key = struct(spec.order, *PRECEDENCE, is_delete().alias("is_delete"))
    per_key_df = changes_df.groupBy(*spec.keys).agg(
        max_by(struct(*spec.columns), when(~is_delete(), sort_key)).alias("_write"),
        F.max(sort_key).alias("_top"),
    )
    latest_change = col("_top")
    return per_key_df.where(col("_write").isNotNull()).select(
        "_write.*",
        latest_change["is_delete"].alias(IS_DELETED),
        when(latest_change["is_delete"], latest_change[spec.order]).alias(DELETED_AT),
    )


def exclude_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. Return all rows if there is no soft-delete column."""
    return (
        df.where(~col(IS_DELETED).eqNullSafe(True)) if IS_DELETED in df.columns else df
    )


def convert_soft_deletes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert soft deletes in a change feed to hard deletes, for consumers of active rows only."""
    return (
        compact_change_feeds([exclude_soft_deleted(feed)], keys)
        if IS_DELETED in feed.columns
        else feed
    )


def _summarise_latest_lifecycle(
    changes_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Keep each window partition's last delete, plus the first insert and all updates after it.

    Adds ``_founder``, the arrival order and timestamp of that insert. The existing table row comes
    first because a struct with a null record id sorts before all others.
    """
    window = f"OVER (PARTITION BY {listed(partition_keys)})"
    last_delete = f"max(if({OPERATION} = '{DELETE_CODE}', _arrival, NULL)) {window}"
    first_insert = f"min(if({OPERATION} = '{INSERT_CODE}', _arrival, NULL)) {window}"
    return (
        changes_df.withColumn("_deleted", expr(last_delete))
        .where("_deleted IS NULL OR _arrival >= _deleted")
        .drop("_deleted")
        .withColumn("_founder", expr(first_insert))
        .where(f"{OPERATION} != '{INSERT_CODE}' OR _arrival = _founder")
    )


def replay(table: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the table as if every valid change were applied sequentially in arrival order.

    No iteration is needed. A delete always removes its key, so only changes after the last delete
    matter. Among those, the first insert (or existing table row) creates the entity, and earlier
    updates are ignored. An update applies only if its timestamp is strictly later, so the final
    row is the first to arrive with the latest timestamp. An initial row with a null timestamp is
    never updated.

    To handle skew, each hot key is first split into ranges. Each range is compacted to at most
    three equivalent changes, keeping only the top-ranked update on either side of its insert.
    """
    time_column = quoted(spec.order)
    order_by = f"{time_column} DESC NULLS LAST, _arrival"
    changes_df = union_snapshot_and_changes(table, feed, spec).withColumn(
        "_arrival", struct(RECORD_ID, spec.order)
    )
    if hot_keys := find_hot_keys(feed, spec.keys, [RECORD_ID]):
        hot_df = changes_df.where(hot_keys.is_hot)
        range_keys = [*spec.keys, "_span"]
        if hot_keys.has_crowded_ties:
            hot_df = hot_df.distinct()
        lifecycles_df = _summarise_latest_lifecycle(
            hot_df.withColumn("_span", hot_keys.span), range_keys
        )
        flagged_df = lifecycles_df.withColumn("_side", expr("_arrival > _founder"))
        compacted_df = first_per_key(
            flagged_df, [*range_keys, OPERATION, "_side"], order_by
        )
        changes_df = changes_df.where(~hot_keys.is_hot).unionByName(
            compacted_df.select(*changes_df.columns)
        )
    is_applicable = f"_arrival = _founder OR _arrival > _founder AND _founder.{time_column} IS NOT NULL"
    candidates_df = _summarise_latest_lifecycle(changes_df, spec.keys).where(
        is_applicable
    )
    return first_per_key(candidates_df, spec.keys, order_by).select(*spec.columns)
