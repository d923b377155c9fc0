"""Reconstruct entity history from a table snapshot and its change feed.

Changes with a null event time cannot be ordered and are excluded. ``spec`` is always the spec of
the target table.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from terrace.functions.comparison import count_below, is_distinct_from
from terrace.functions.names import quoted
from terrace.operators.changes import (
    PRECEDENCE,
    standardise_valid_changes,
    union_snapshot_and_changes,
    is_delete,
)
from terrace.operators.cleanse import is_valid
from terrace.operators.dedupe import latest_per_key
from terrace.operators.sequences import Sequences, last_non_null
from terrace.spec import DELETE_CODE, OPERATION, RECORD_ID, UPDATE_CODE, TableSpec


def build_scd2_history(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an entity's attributes.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the time of the
    next delete or attribute change. A write that only changes the event time creates no version.
    """
    event_time = col(spec.order)
    timeline = Sequences.of(
        union_snapshot_and_changes(snapshot, feed, spec).where(event_time.isNotNull()),
        spec.keys,
        [spec.order],
        settle_ties_by=PRECEDENCE,
        probe=feed.where(event_time.isNotNull()),
    )
    state = when(~is_delete(), struct(*spec.attributes))
    state_changes = timeline.look_back(
        _previous=last_non_null(struct(state.alias("standing")))
    ).where(is_distinct_from(state, col("_previous.standing")))
    versions = state_changes.look_ahead(valid_to=event_time).rows.where(~is_delete())
    return versions.select(
        *spec.keys,
        *spec.attributes,
        event_time.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def forward_fill_changes(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Recover otherwise valid changes by forward-filling their missing required values.

    Values come from the entity's last complete record, identified by ``donor_record_id`` (null
    for a snapshot row). A change cannot be recovered if its entity was unknown or deleted at its
    event time.
    """
    has_event_time = isnotnull(spec.order)
    is_complete = is_valid(spec.changes)
    timeline = Sequences.of(
        union_snapshot_and_changes(snapshot, feed, replace(spec, required=())).where(
            has_event_time
        ),
        spec.keys,
        [spec.order, RECORD_ID],
        settle_ties_by=[RECORD_ID],
        probe=feed.where(has_event_time),
    )
    last_complete = last_non_null(
        when(is_complete, struct(RECORD_ID, OPERATION, *spec.required))
    )
    fill_source = col("_donor")

    def fill_missing(name: str) -> Column:
        has_value = is_valid(replace(spec, required=(name,)))
        return when(has_value, col(name)).otherwise(fill_source[name])

    return (
        timeline.look_back(_donor=last_complete)
        .rows.where(~is_complete & (fill_source[OPERATION] != DELETE_CODE))
        .withColumns({name: fill_missing(name) for name in spec.required})
        .select(
            RECORD_ID,
            *spec.changes.columns,
            fill_source[RECORD_ID].alias("donor_record_id"),
        )
    )


def counts_as_of(
    snapshot: DataFrame,
    feed: DataFrame,
    spec: TableSpec,
    report_dates: Sequence[date],
    group_by: Sequence[str],
    conditions: dict[str, Column],
) -> DataFrame:
    """Count entities meeting each condition, per group, as of the end of each report date.

    An entity's state is its latest record on or before that date. Records are first deduplicated
    to one per entity and report date, which bounds the window partition size. Entities with the
    same group and date range are aggregated before the range is exploded into dates.
    """
    report_dates = sorted(set(report_dates))
    date_array = lit([day.isoformat() for day in report_dates]).cast("array<date>")
    events = union_snapshot_and_changes(snapshot, feed, spec).where(
        col(spec.order).isNotNull()
    )
    first_index = count_below(
        col(spec.order).cast("date"), date_array, len(report_dates)
    )
    effective = events.withColumn("_first", first_index).where(
        col("_first") < len(report_dates)
    )
    states = latest_per_key(
        effective, [*spec.keys, "_first"], [spec.order, *PRECEDENCE]
    )
    next_index = lead("_first", 1, len(report_dates)).over(
        Window.partitionBy(*spec.keys).orderBy("_first")
    )
    interval_counts = (
        states.withColumn("_last", next_index - 1)
        .where(~is_delete())
        .groupBy(*group_by, "_first", "_last")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    interval_dates = F.slice(
        date_array, col("_first") + 1, col("_last") - col("_first") + 1
    )
    return (
        interval_counts.withColumn("as_of_date", explode(interval_dates))
        .groupBy("as_of_date", *group_by)
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def _with_previous_write(
    feed: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Attach the preceding write for the same key, by event time, as a ``previous`` struct.

    Only inserts and updates that directly follow another insert or update are returned.
    """
    has_event_time = col(spec.order).isNotNull()
    changes = standardise_valid_changes(feed, spec).where(has_event_time)
    timeline = Sequences.of(
        changes.select(*spec.keys, spec.order, RECORD_ID, OPERATION, *columns),
        spec.keys,
        [spec.order, RECORD_ID],
        settle_ties_by=[RECORD_ID],
        probe=feed.where(has_event_time),
    )
    with_previous = timeline.look_back(
        previous=last_non_null(struct(OPERATION, *columns))
    ).rows
    return with_previous.where(
        ~is_delete() & (col("previous")[OPERATION] != DELETE_CODE)
    )


def count_transitions(feed: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Count transitions of ``column`` and their distinct keys per date and from/to value pair."""
    before = col("previous")[column]
    after = col(column)
    return (
        _with_previous_write(feed, spec, [column])
        .where(is_distinct_from(before, after))
        .groupBy(
            col(spec.order).cast("date").alias("change_date"),
            before.alias(f"from_{column}"),
            after.alias(f"to_{column}"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct(*spec.keys).alias("key_count"),
        )
    )


def count_column_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the updates that changed each attribute and those that set it to null.

    The 'none' row counts updates that changed no attributes.
    """
    writes = _with_previous_write(feed, spec, spec.attributes)
    changed = {
        name: f"NOT previous.{quoted(name)} <=> {quoted(name)}"
        for name in spec.attributes
    }
    nulled = {
        name: f"{changed[name]} AND {quoted(name)} IS NULL" for name in spec.attributes
    }
    changed["none"], nulled["none"] = f"NOT ({' OR '.join(changed.values())})", "false"
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS compared_count"),
            expr(f"count_if({changed[name]}) AS update_count"),
            expr(f"count_if({nulled[name]}) AS erased_count"),
        )
        for name in changed
    )
    totals = writes.where(col(OPERATION) == UPDATE_CODE).agg(
        array(*column_stats).alias("lines")
    )
    return totals.select(inline("lines"))
