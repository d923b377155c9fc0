"""Backfill late-arriving changes for batch dates that have already been committed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.errors import IncompatibleTableError
from terrace.functions.literals import is_in_dates
from terrace.operators import merge
from terrace.operators.cleanse import clean, valid_rows
from terrace.operators.feed_health import summarise_daily_batches, get_delivery_dates
from terrace.operators.skew import broadcast_or_skew_join
from terrace.plans import audit
from terrace.plans.backlog import Backlog
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source
from terrace.sources.table_merge import replace_entity_rows
from terrace.sources.versioned import Location, VersionedTable, open_table
from terrace.spec import BATCH_DATE, RECORD_ID

_FEED_SPEC = CUSTOMERS.changes
_DELIVERY_COLUMNS = {**_FEED_SPEC.columns, BATCH_DATE: "date"}
_CHANGE_METRICS = ("inserted", "updated", "deleted")

# Commit details key for the version that a backfill replayed from.
_REPLAYED_FROM = "redone_from"


def _read_deliveries(inputs: BatchInputs, source: Source) -> DataFrame:
    return inputs.records(source, _DELIVERY_COLUMNS).select(
        RECORD_ID, *_DELIVERY_COLUMNS
    )


def store_deliveries(
    spark: SparkSession, feed: Source, deliveries: Location
) -> Outcome:
    """Store delivered changes, partitioned by batch date, for catch-up runs and replays."""
    table = open_table(spark, deliveries)
    with BatchInputs(spark) as inputs:
        staged = table.stage(_read_deliveries(inputs, feed), partition_by=BATCH_DATE)
    commit = table.append_staged(staged)
    stored_df = table.read(commit.version)
    return finish(
        "store_deliveries", stored_df, stored_rows=commit.row_count, **inputs.lost
    )


def _find_last_valid_version(
    table: VersionedTable, backlog: Backlog, batch_date: date
) -> int:
    """Return the latest version before ``batch_date`` not invalidated by a later backfill."""
    commits = backlog.commits()
    version = min(
        c.base_version
        for c in commits
        if c.details.get(BATCH_DATE, "") >= str(batch_date)
    )
    for commit in reversed(commits):
        if commit.version > version:
            version = min(version, commit.details.get(_REPLAYED_FROM, version))
    for commit in table.commits(after=version):
        if commit not in commits and any(
            commit.details.get(metric, 1) for metric in _CHANGE_METRICS
        ):
            raise IncompatibleTableError(
                f"redoing {batch_date} would undo version {commit.version} of another job"
            )
    return version


def _replay_feed(
    base_df: DataFrame, feed: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    result_df = base_df
    rules = merge.MergeRules.newer_wins(_FEED_SPEC)
    partitioned_df = scratch.store(feed, BATCH_DATE)
    for batch_date in get_delivery_dates(partitioned_df):
        batch = clean(
            partitioned_df.where(is_in_dates(BATCH_DATE, [batch_date])), _FEED_SPEC
        )
        result_df = scratch.store(merge.apply_batch(result_df, batch, rules))
    return result_df


def backfill_changes(
    spark: SparkSession,
    target: Location,
    deliveries: Location,
    late: Source,
    audit_log: Location,
    run_time: datetime,
    job_name: str = audit.CHANGE_JOB_NAME,
) -> Outcome:
    """Backfill a table maintained by ``catch_up_changes`` as if late rows had arrived on time.

    Only customers with late rows are replayed, starting from the earliest affected batch date, or
    from that of a previous backfill which invalidated the versions in between. The result is one
    new version. Rows already in ``deliveries`` are ignored, and rows for pending batch dates are
    stored but not merged.
    """
    table, deliveries_table, audit_table = (
        open_table(spark, location) for location in (target, deliveries, audit_log)
    )
    with BatchInputs(spark) as inputs:
        backlog = Backlog(
            table,
            inputs.rows(deliveries_table.read(), _DELIVERY_COLUMNS),
            job_name,
            _FEED_SPEC,
        )
        incoming_df = _read_deliveries(inputs, late)
        existing_df = deliveries_table.read().where(
            is_in_dates(BATCH_DATE, get_delivery_dates(incoming_df))
        )
        staged = deliveries_table.stage(
            incoming_df.distinct().join(existing_df, RECORD_ID, "left_anti")
        )
    late_df = staged.rows.where(backlog.is_merged())
    late_dates = get_delivery_dates(late_df)
    counts = dict.fromkeys(("late_rows", *_CHANGE_METRICS), 0)
    passed = True
    if late_dates:
        counts["late_rows"] = late_df.count()
        start_version = _find_last_valid_version(table, backlog, late_dates[0])
        replay_df = deliveries_table.read().unionByName(staged.rows)
        replay_df = replay_df.where(
            backlog.is_merged() & ~backlog.is_merged(start_version)
        )
        summaries = summarise_daily_batches(
            replay_df.where(is_in_dates(BATCH_DATE, late_dates)), _FEED_SPEC
        ).collect()
        with ScratchDirectory(spark) as scratch:
            customers_df = valid_rows(late_df, _FEED_SPEC).select(*_FEED_SPEC.keys)
            keys_df, size_bytes = scratch.store_sized(customers_df.distinct())
            base_df, feed_df = (
                broadcast_or_skew_join(
                    df, keys_df, _FEED_SPEC.keys, "left_semi", size=size_bytes
                )
                for df in (table.read(start_version), replay_df)
            )
            details = backlog.details_of(summaries) | {_REPLAYED_FROM: start_version}
            commit = replace_entity_rows(
                table,
                keys_df,
                lambda _: _replay_feed(base_df, feed_df, scratch),
                details=details,
            )
        counts |= {metric: commit.details[metric] for metric in _CHANGE_METRICS}
        counts_df = audit.get_commit_counts(spark, counts["late_rows"], commit)
        backfill_job_name = f"{job_name}.backfill"
        passed = audit.audit_commit(
            table,
            commit,
            counts_df,
            audit_table,
            backfill_job_name,
            run_time,
            CUSTOMER_CHECKS,
        )
    # Commit the deliveries last so that a retry after an interrupted run still treats them as new.
    if staged.contents.row_count:
        deliveries_table.append_staged(staged)
    return finish(
        "backfill_changes", table.read(), passed=passed, **counts, **inputs.lost
    )
