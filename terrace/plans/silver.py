"""Jobs that build Silver from full extracts and quarantine dropped records."""

from datetime import datetime

from pyspark.sql import SparkSession

from terrace.customers import CUSTOMERS
from terrace.functions.literals import timestamp_literal
from terrace.operators import cleanse, merge
from terrace.operators.batches import build_deduplicated_batch
from terrace.plans.outcome import Outcome, finish
from terrace.sources.inputs import Source, with_record_id, open_batch
from terrace.sources.table_merge import merge_into, reload_table
from terrace.sources.versioned import Location, open_table
from terrace.spec import TableSpec


def load_silver(
    spark: SparkSession,
    bronze: Source,
    silver: Location,
    run_time: datetime,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Overwrite Silver with the latest valid Bronze row per key, standardised and timestamped."""
    table = open_table(spark, silver)
    with open_batch(spark, bronze, spec.columns) as (bronze_df, parse_error_counts):
        batch = build_deduplicated_batch(bronze_df, spec)
        commit = table.write(
            cleanse.with_processed_at(batch.rows(), run_time), keys=spec.keys
        )
    return finish(
        "load_silver",
        table.read(commit.version),
        bronze_rows=batch.counts()["incoming_rows"],
        silver_rows=commit.row_count,
        **parse_error_counts,
    )


def fold_increment(
    spark: SparkSession,
    silver: Location,
    batch: Source,
    run_time: datetime,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Upsert a batch into timestamped Silver, keeping the latest row per key. No keys are deleted."""
    table = open_table(spark, silver)
    base_commit = table.commit_of()
    audit_columns = {cleanse.PROCESSED_AT: timestamp_literal(run_time)}
    with open_batch(spark, batch, spec.columns) as (incoming_df, parse_error_counts):
        if base_commit.contents.keys == list(spec.keys):
            timestamped_batch = build_deduplicated_batch(
                incoming_df, spec
            ).with_columns(audit_columns)
            rules = merge.MergeRules(spec.keys, merge.ranks_higher(spec.order))
            commit = merge_into(table, timestamped_batch, rules, assign=audit_columns)
        else:
            valid_df = cleanse.valid_rows(incoming_df, spec)
            details = {"incoming_rows": incoming_df.count()}
            merged_df = merge.upsert_by_union(
                table.read(base_commit.version), valid_df, spec
            ).withColumns(audit_columns)
            commit = table.write(
                merged_df, keys=spec.keys, base=base_commit, details=details
            )
    return finish(
        "fold_increment",
        table.read(commit.version),
        existing_rows=base_commit.row_count,
        incoming_rows=commit.details["incoming_rows"],
        final_rows=commit.row_count,
        **parse_error_counts,
    )


def publish_silver(
    spark: SparkSession, silver: Location, versioned: Location
) -> Outcome:
    """Publish Silver, without its processing timestamp, as a new version of the merge target."""
    source_table = open_table(spark, silver)
    target_table = open_table(spark, versioned)
    source_commit = source_table.commit_of()
    staged = target_table.stage_from(
        source_table, source_commit, lambda df: df.drop(cleanse.PROCESSED_AT)
    )
    commit = target_table.publish(staged)
    return finish(
        "publish_silver",
        target_table.read(commit.version),
        source_rows=source_commit.row_count,
        published_rows=commit.row_count,
        table_version=commit.version,
    )


def reload_from_extract(
    spark: SparkSession, extract: Source, target: Location, spec: TableSpec = CUSTOMERS
) -> Outcome:
    """Clean a full extract and reload a versioned table from it, recording the changes."""
    table = open_table(spark, target)
    with open_batch(spark, extract, spec.columns) as (extract_df, parse_error_counts):
        commit = reload_table(table, cleanse.clean(extract_df, spec), spec.keys)
    return finish(
        "reload_from_extract",
        table.read(commit.version),
        final_rows=commit.row_count,
        table_version=commit.version,
        **parse_error_counts,
    )


def quarantine_dropped(
    spark: SparkSession,
    bronze: Source,
    quarantine: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Quarantine each Bronze record with at least one copy excluded from Silver, with the reason."""
    table = open_table(spark, quarantine)
    with open_batch(spark, bronze, spec.columns) as (bronze_df, parse_error_counts):
        commit = table.write(
            cleanse.find_dropped_records(with_record_id(bronze_df), spec)
        )
    quarantined_df = table.read(commit.version)
    return finish(
        "quarantine_dropped",
        quarantined_df,
        records=commit.row_count,
        **parse_error_counts,
    )
