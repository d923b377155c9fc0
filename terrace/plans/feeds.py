"""Jobs that derive SCD Type 2 history, recovered changes and daily summaries from a CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terrace.customers import CUSTOMERS
from terrace.operators.cleanse import is_valid
from terrace.operators.dedupe import latest_per_key
from terrace.operators.history import forward_fill_changes, build_scd2_history
from terrace.operators.profile import build_daily_sketches
from terrace.operators.skew import broadcast_or_skew_join
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source, open_batch
from terrace.sources.table_merge import replace_entity_rows
from terrace.sources.versioned import Location, open_table
from terrace.spec import BATCH_DATE, TableSpec


def publish_history(
    spark: SparkSession,
    base: Source,
    feed: Source,
    history: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Publish SCD Type 2 history for every key from a clean base table and its full CDC feed."""
    table = open_table(spark, history)
    with BatchInputs(spark) as inputs:
        changes_df = inputs.records(feed, spec.changes.columns)
        history_df = build_scd2_history(
            inputs.rows(base, spec.columns), changes_df, spec
        )
        commit = table.write(history_df, keys=[*spec.keys, "valid_from"])
    result_df = table.read(commit.version)
    return finish("publish_history", result_df, periods=commit.row_count, **inputs.lost)


def update_history(
    spark: SparkSession,
    base: Source,
    feed: Source,
    batch: Source,
    history: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Incrementally update SCD Type 2 history after ``batch`` has been appended to ``feed``.

    A late-arriving change can split or close any past validity period, so the full history of each
    key in the batch is recomputed. Other keys are skipped, and only changed periods are merged.
    """
    table = open_table(spark, history)
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        changes_df = inputs.records(feed, spec.changes.columns)
        base_df = inputs.rows(base, spec.columns)
        # The feed includes the batch, so snapshot the cast failures now to avoid double counting.
        cast_failures = dict(inputs.lost)
        batch_df = inputs.rows(batch, spec.changes.columns).where(
            is_valid(spec.changes)
        )
        keys_df, keys_size = scratch.store_sized(batch_df.select(*spec.keys).distinct())

        def filter_affected(df: DataFrame) -> DataFrame:
            return broadcast_or_skew_join(
                df, keys_df, spec.keys, "left_semi", size=keys_size
            )

        history_df = build_scd2_history(
            filter_affected(base_df), scratch.store(filter_affected(changes_df)), spec
        )
        commit = replace_entity_rows(
            table, keys_df, lambda _: history_df, keep_changes=True
        )
    metrics = {
        name: commit.details[name] for name in ("inserted", "updated", "deleted")
    }
    return finish(
        "update_history", table.read(commit.version), **metrics, **cast_failures
    )


def recover_rejected(
    spark: SparkSession,
    base: Source,
    feed: Source,
    batch: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Forward-fill changes rejected for missing values and write them as a batch to reapply."""
    table = open_table(spark, batch)
    with BatchInputs(spark) as inputs:
        changes_df = inputs.records(feed, spec.changes.columns)
        commit = table.write(
            forward_fill_changes(inputs.rows(base, spec.columns), changes_df, spec)
        )
    result_df = table.read(commit.version)
    return finish(
        "recover_rejected", result_df, recovered=commit.row_count, **inputs.lost
    )


def summarise_days(
    spark: SparkSession, feed: Source, summaries: Location, spec: TableSpec = CUSTOMERS
) -> Outcome:
    """Upsert a row count and a sketch of the changed keys for each batch date in a feed.

    Summaries for other dates are preserved, so the feed itself does not need to be retained.
    """
    table = open_table(spark, summaries)
    with open_batch(spark, feed, {**spec.changes.columns, BATCH_DATE: "date"}) as (
        changes_df,
        cast_failures,
    ):
        daily_df = build_daily_sketches(
            changes_df.where(is_valid(spec.changes)), BATCH_DATE, spec.keys
        )
        if base_commit := table.latest():
            combined_df = daily_df.withColumn("_fresh", lit(True)).unionByName(
                table.read(base_commit.version), allowMissingColumns=True
            )
            daily_df = latest_per_key(combined_df, [BATCH_DATE], ["_fresh"]).drop(
                "_fresh"
            )
        commit = table.publish(
            table.stage(daily_df, keys=[BATCH_DATE], base=base_commit, buckets=0)
        )
    return finish(
        "summarise_days",
        table.read(commit.version),
        days=commit.row_count,
        **cast_failures,
    )
