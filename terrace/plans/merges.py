"""Jobs that merge a batch of upserts or CDC records into a versioned table.

Each job commits exactly one version. A batch can be a table or CSV files with headers. For CSV
input, the result reports how many values in each column could not be cast to the column's type.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from terrace.customers import CUSTOMERS
from terrace.operators import changes, cleanse, merge, reconcile
from terrace.operators.batches import build_deduplicated_batch
from terrace.plans.outcome import Outcome, finish
from terrace.sources.deliveries import HEADER_MATCHES, LOST_VALUES
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import (
    BatchInputs,
    Source,
    with_record_id,
    open_batch,
    read_deliveries,
)
from terrace.sources.numbering import FILE_PATH
from terrace.sources.schemas import require_exact_schema
from terrace.sources.table_merge import changes_between, merge_into, replace_entity_rows
from terrace.sources.versioned import (
    Commit,
    CommitMetadata,
    Location,
    VersionedTable,
    open_table,
)
from terrace.spec import IS_DELETED, TableSpec

_REPORTED_METRICS = (
    "incoming_rows",
    "valid_rows",
    "inserted",
    "updated",
    "deleted",
    "ignored",
)


def merge_delivery(
    table: VersionedTable,
    raw_df: DataFrame,
    spec: TableSpec,
    *,
    guard_deletes: bool = False,
    refuse_repeats: bool = False,
    keep_changes: bool = False,
    details: CommitMetadata | None = None,
    marks: CommitMetadata | None = None,
) -> Commit:
    """Validate raw rows, deduplicate to the latest per key and merge. Shared by the merge jobs."""
    batch = build_deduplicated_batch(raw_df, spec, must_be_unique=refuse_repeats)
    rules = merge.MergeRules.newer_wins(spec, guard_deletes)
    if IS_DELETED in table.commit_of().contents.columns.keys() - spec.columns.keys():
        batch = batch.with_columns(changes.soft_delete_defaults(spec))
        rules = replace(rules, soft_by=spec.order)
    return merge_into(
        table, batch, rules, keep_changes=keep_changes, details=details, marks=marks
    )


def _build_merge_result(
    job_name: str, table: VersionedTable, commit: Commit, cast_failures: dict[str, int]
) -> Outcome:
    metrics = {name: commit.details[name] for name in _REPORTED_METRICS} | cast_failures
    result_df = table.read(commit.version)
    return finish(
        job_name,
        result_df,
        **metrics,
        final_rows=commit.row_count,
        table_version=commit.version,
    )


def merge_upserts(
    spark: SparkSession,
    target: Location,
    batch: Source,
    refuse_repeats: bool = False,
    keep_changes: bool = False,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Upsert a batch, updating existing keys only when the incoming row is strictly newer.

    A soft-deleted key is restored only if the incoming row is newer than the delete.

    Args:
        refuse_repeats: Reject the batch if it has duplicate keys instead of keeping the latest row.
        keep_changes: Store the changed rows separately for downstream incremental jobs.
    """
    table = open_table(spark, target)
    with open_batch(spark, batch, spec.columns) as (raw_df, cast_failures):
        commit = merge_delivery(
            table,
            raw_df,
            spec,
            refuse_repeats=refuse_repeats,
            keep_changes=keep_changes,
        )
    return _build_merge_result("merge_upserts", table, commit, cast_failures)


def merge_csv_files(
    spark: SparkSession,
    target: Location,
    source: Source,
    file_report: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Upsert CSV files whose header matches the schema and report on all files, loaded or not.

    The report contains cast failure and row outcome counts for each file.
    """
    table = open_table(spark, target)
    report_table = open_table(spark, file_report)
    with ScratchDirectory(spark) as scratch:
        csv_files = read_deliveries(spark, source, scratch)
        headers_df, file_count = scratch.store_counted(
            csv_files.header_report(spec.columns)
        )
        parsed_df = scratch.store(
            csv_files.counted(file_count).rows_with_losses(spec.columns)
        )
        commit = merge_delivery(table, parsed_df, spec, keep_changes=True)
        applied_df = changes_between(table, commit.base_version, commit.version)
        outcomes_df = reconcile.count_row_outcomes(
            parsed_df, applied_df, spec, "file_id", LOST_VALUES
        )
        files_df = headers_df.selectExpr(
            "file_id", FILE_PATH, f"{HEADER_MATCHES} AS accepted"
        )
        report_commit = report_table.write(
            files_df.join(outcomes_df, "file_id", "left").fillna(0)
        )
    metrics = {name: commit.details[name] for name in _REPORTED_METRICS}
    return finish(
        "merge_csv_files", report_table.read(report_commit.version), **metrics
    )


def apply_changes(
    spark: SparkSession,
    target: Location,
    batch: Source,
    guard_deletes: bool = False,
    blank_is_null: bool = False,
    keep_changes: bool = False,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Apply the latest valid change per key: D deletes, U updates if newer, I inserts if absent.

    On a table with soft deletes, D flags the row as deleted, and only an I newer than both the row
    and the delete restores it. Soft deletes and restores both count as updates.

    Args:
        guard_deletes: Ignore deletes that are not newer than the target row.
        blank_is_null: Reject changes with blank required strings as well as null ones.
        keep_changes: Store the changed rows separately for downstream incremental jobs.
    """
    cdc_spec = replace(spec.changes, blank_is_null=blank_is_null or spec.blank_is_null)
    table = open_table(spark, target)
    with open_batch(spark, batch, cdc_spec.columns) as (raw_df, cast_failures):
        commit = merge_delivery(
            table,
            raw_df,
            cdc_spec,
            guard_deletes=guard_deletes,
            keep_changes=keep_changes,
        )
    return _build_merge_result("apply_changes", table, commit, cast_failures)


def _resolve_and_merge(
    job_name: str,
    table: VersionedTable,
    batch: Source,
    spec: TableSpec,
    operator: Callable[[DataFrame, DataFrame, TableSpec], DataFrame],
    assignments: dict[str, Column] | None = None,
) -> Outcome:
    """Recompute the rows for the batch's keys with ``operator`` and merge those that changed."""
    with open_batch(table.spark, batch, spec.changes.columns) as (
        raw_df,
        cast_failures,
    ):
        changes_df = with_record_id(raw_df)
        keys_df = cleanse.valid_rows(changes_df, spec.changes).select(*spec.keys)
        commit = replace_entity_rows(
            table,
            keys_df,
            lambda df: operator(df, changes_df, spec),
            assign=assignments,
        )
    metrics = {
        name: commit.details[name] for name in ("inserted", "updated", "deleted")
    } | cast_failures
    result_df = table.read(commit.version)
    return finish(
        job_name,
        result_df,
        **metrics,
        final_rows=commit.row_count,
        table_version=commit.version,
    )


def replay_changes(
    spark: SparkSession, target: Location, batch: Source, spec: TableSpec = CUSTOMERS
) -> Outcome:
    """Replay all changes in arrival order, so an insert and its later updates all take effect.

    Rejects tables whose schema differs from the spec, including those with soft-delete columns.
    """
    table = open_table(spark, target)
    require_exact_schema(table.commit_of().contents.columns, spec.columns)
    return _resolve_and_merge("replay_changes", table, batch, spec, changes.replay)


def apply_soft_deletes(
    spark: SparkSession, target: Location, batch: Source, spec: TableSpec = CUSTOMERS
) -> Outcome:
    """Apply changes in event-time order, retaining deleted rows with an ``is_deleted`` flag."""
    table = open_table(spark, target)
    defaults = changes.soft_delete_defaults(spec)
    table_schema = table.commit_of().contents.columns
    require_exact_schema(
        {name: table_schema[name] for name in table_schema if name not in defaults},
        spec.columns,
    )
    missing_columns = {
        name: value for name, value in defaults.items() if name not in table_schema
    }
    return _resolve_and_merge(
        "apply_soft_deletes", table, batch, spec, changes.soft_delete, missing_columns
    )


def quarantine_changes(
    spark: SparkSession,
    batch: Source,
    quarantine: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Quarantine a CDC batch's invalid rows with all their columns and the rule each violates."""
    table = open_table(spark, quarantine)
    with open_batch(spark, batch, spec.changes.columns) as (changes_df, cast_failures):
        commit = table.write(cleanse.rejected_rows(changes_df, spec.changes))
    result_df = table.read(commit.version)
    return finish(
        "quarantine_changes", result_df, invalid_rows=commit.row_count, **cast_failures
    )


def derive_changes(
    spark: SparkSession,
    old_extract: Source,
    new_extract: Source,
    batch: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Diff two full extracts into a batch for ``apply_changes``, for sources without CDC.

    Rows that differ only in their timestamp, or match after standardisation, produce no change.
    """
    table = open_table(spark, batch)
    with BatchInputs(spark) as inputs:
        old_df, new_df = (
            cleanse.clean(inputs.rows(extract, spec.columns), spec)
            for extract in (old_extract, new_extract)
        )
        diff_df = merge.diff_snapshots(
            old_df, new_df, spec.keys, disregard=[spec.order]
        )
        commit = table.write(merge.to_change_batch(merge.to_change_feed(diff_df)))
    result_df = table.read(commit.version)
    return finish("derive_changes", result_df, changes=commit.row_count, **inputs.lost)
