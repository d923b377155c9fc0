"""Health checks that detect lost, late or replayed records in a change feed.

``spec`` is always the spec of the target table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when, xxhash64

from terrace.operators.cleanse import is_valid, valid_rows
from terrace.operators.sequences import Sequences, running_max, last_non_null
from terrace.spec import (
    BATCH_DATE,
    DELETE_CODE,
    INSERT_CODE,
    OPERATION,
    RECORD_ID,
    UPDATE_CODE,
    TableSpec,
)


def get_delivery_dates(feed: DataFrame) -> list[date]:
    """Return the feed's batch dates in ascending order. Collects at most one row per day."""
    return sorted(
        batch_date for (batch_date,) in feed.select(BATCH_DATE).distinct().collect()
    )


def summarise_daily_batches(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each batch date's row count, checksum, valid count and latest valid event time."""
    valid = is_valid(spec)
    return feed.groupBy(BATCH_DATE).agg(
        count("*").alias("row_count"),
        F.sum(xxhash64(*spec.keys, spec.order).cast("decimal(20)")).alias("checksum"),
        count_if(valid).alias("valid_count"),
        F.max(when(valid, col(spec.order))).alias("newest"),
    )


def _sequence_by_arrival(
    changes: DataFrame, feed: DataFrame, spec: TableSpec
) -> Sequences:
    return Sequences.of(
        changes, spec.keys, [RECORD_ID], settle_ties_by=[RECORD_ID], probe=feed
    )


def compute_lateness_metrics(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the valid changes per batch date that are undated, late or out of order.

    A change is late if its event date precedes its batch date, and out of order if a newer change
    for the same key arrived first. Duplicate records are counted once.
    """
    changes = valid_rows(feed, spec.changes).select(
        *spec.keys, RECORD_ID, spec.order, BATCH_DATE
    )
    event_time = col(spec.order)
    sequenced = (
        _sequence_by_arrival(changes, feed, spec)
        .look_back(_newest_seen=running_max(event_time))
        .rows
    )
    days_late = datediff(BATCH_DATE, event_time.cast("date"))
    return sequenced.groupBy(BATCH_DATE).agg(
        count("*").alias("change_count"),
        count_if(event_time.isNull()).alias("undated_count"),
        count_if(days_late > 0).alias("late_count"),
        count_if(event_time < col("_newest_seen")).alias("out_of_order_count"),
        F.max(days_late).alias("max_days_late"),
    )


def find_lifecycle_violations(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return changes that insert an existing key, or update or delete a missing key.

    Args:
        snapshot: Rows whose keys exist before the feed starts. Duplicates are allowed.
    """
    changes = valid_rows(feed, spec.changes).select(
        *spec.keys, RECORD_ID, OPERATION, BATCH_DATE
    )
    seed_inserts = snapshot.select(
        *spec.keys, lit(INSERT_CODE).alias(OPERATION)
    ).distinct()
    operation = col(OPERATION)
    lifecycles = _sequence_by_arrival(
        changes.unionByName(seed_inserts, allowMissingColumns=True), feed, spec
    )
    with_prior_state = lifecycles.look_back(
        _last_turn=last_non_null(when(operation != UPDATE_CODE, operation)),
        previous_record_id=last_non_null(col(RECORD_ID)),
    ).rows
    key_existed = col("_last_turn").eqNullSafe(INSERT_CODE)
    violation = (
        when(key_existed & (operation == INSERT_CODE), "insert_of_present")
        .when(~key_existed & (operation == UPDATE_CODE), "update_of_absent")
        .when(~key_existed & (operation == DELETE_CODE), "delete_of_absent")
    )
    return with_prior_state.select(
        RECORD_ID,
        *spec.keys,
        BATCH_DATE,
        violation.alias("fault"),
        "previous_record_id"
    ).where(col("fault").isNotNull())
