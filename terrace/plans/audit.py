"""Reconciliation and audit logging jobs. Records are written for both passed and failed runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.errors import IncompatibleTableError
from terrace.functions.comparison import FAILED, PASSED, SUCCESS
from terrace.functions.literals import create_literal_df, timestamp_literal
from terrace.operators import quality, reconcile, run_history
from terrace.plans.outcome import Outcome, finish
from terrace.sources.inputs import Source, open_batch
from terrace.sources.versioned import (
    MERGE,
    Commit,
    CommitMetadata,
    Location,
    VersionedTable,
    open_table,
)
from terrace.spec import BATCH_DATE, TableSpec

# Job name for the customer change feed in audit logs.
CHANGE_JOB_NAME = "CustomerCDCProcessing"

RUN_COLUMNS = {
    "job_name": "string",
    "source_count": "bigint",
    "target_before_count": "bigint",
    "target_after_count": "bigint",
    "expected_target_after_count": "bigint",
    "insert_count": "bigint",
    "update_count": "bigint",
    "delete_count": "bigint",
    "dq_status": "string",
    "reconciliation_status": "string",
    "run_status": "string",
    "run_timestamp": "timestamp_ntz",
}

# Populated only when a merge's batch metrics are logged; null in other records.
_MERGE_COLUMNS = {
    "table_version": "bigint",
    BATCH_DATE: "date",
    "invalid_count": "bigint",
    "superseded_count": "bigint",
    "ignored_count": "bigint",
}

_LOG_COLUMNS = {"record_id": "bigint", **RUN_COLUMNS, **_MERGE_COLUMNS}


def build_counts_df(spark: SparkSession, **counts: object) -> DataFrame:
    """Build a single-row DataFrame from precomputed audit metrics."""
    return create_literal_df(
        spark, [counts], {name: _LOG_COLUMNS[name] for name in counts}
    )


def get_merge_counts(spark: SparkSession, merge_commit: Commit) -> DataFrame:
    """Return a merged batch's row counts by outcome. The six counts sum to ``source_count``."""
    metrics = merge_commit.details
    return build_counts_df(
        spark,
        table_version=merge_commit.version,
        batch_date=metrics.get(BATCH_DATE),
        source_count=metrics["incoming_rows"],
        invalid_count=metrics["incoming_rows"] - metrics["valid_rows"],
        superseded_count=metrics["valid_rows"] - metrics["net_rows"],
        ignored_count=metrics["ignored"],
        insert_count=metrics["inserted"],
        update_count=metrics["updated"],
        delete_count=metrics["deleted"],
    )


def get_commit_counts(
    spark: SparkSession, source_count: int, commit: Commit
) -> DataFrame:
    """Return a commit's insert, update and delete counts along with ``source_count``."""
    metrics = commit.details
    return build_counts_df(
        spark,
        table_version=commit.version,
        source_count=source_count,
        insert_count=metrics["inserted"],
        update_count=metrics["updated"],
        delete_count=metrics["deleted"],
    )


def append_record(
    audit_table: VersionedTable,
    reconciled_df: DataFrame,
    job_name: str,
    run_time: datetime,
    dq_status: str,
    marks: CommitMetadata | None = None,
) -> Commit:
    """Log a ``reconcile_counts`` result. A run succeeds only if reconciliation and DQ both pass."""
    latest_commit = audit_table.latest()
    succeeded_sql = f"reconciliation_status = '{PASSED}' AND dq_status = '{PASSED}'"
    metadata_cols = {
        "record_id": lit(latest_commit.row_count if latest_commit else 0),
        "job_name": lit(job_name),
        "dq_status": lit(dq_status),
        "run_timestamp": timestamp_literal(run_time),
    }
    record_df = reconciled_df.withColumns(metadata_cols).selectExpr(
        "*", f"if({succeeded_sql}, '{SUCCESS}', '{FAILED}') AS run_status"
    )
    select_exprs = (
        f"CAST({name if name in record_df.columns else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in _LOG_COLUMNS.items()
    )
    return audit_table.append(record_df.selectExpr(*select_exprs), marks=marks)


def read_log(audit_table: VersionedTable) -> DataFrame:
    """Return all audit records, or an empty DataFrame if nothing has been logged yet."""
    return (
        audit_table.read()
        if audit_table.latest()
        else create_literal_df(audit_table.spark, [], _LOG_COLUMNS)
    )


def show_audit_log(
    spark: SparkSession, audit_log: Location, limit: int = 20
) -> Outcome:
    """List each job's latest audit records, newest first."""
    latest_df = run_history.get_latest_runs(
        read_log(open_table(spark, audit_log)), limit
    )
    return finish(
        "show_audit_log", latest_df.orderBy(desc("run_timestamp"), desc("record_id"))
    )


def _build_audit_result(
    job: str, audit_table: VersionedTable, log_commit: Commit, **loss_counts: int
) -> Outcome:
    record_df = audit_table.read_appended(log_commit)
    row = record_df.first().asDict()
    counts = {name: row[name] for name in RUN_COLUMNS if name.endswith("_count")}
    return finish(
        job, record_df, passed=row["run_status"] == SUCCESS, **counts, **loss_counts
    )


def audit_commit(
    table: VersionedTable,
    commit: Commit,
    counts_df: DataFrame,
    audit_table: VersionedTable,
    job_name: str,
    run_time: datetime,
    rules: Sequence[quality.Rule],
    marks: CommitMetadata | None = None,
) -> bool:
    """Validate a table version, reconcile its row count with ``counts_df`` and log the result.

    The previous row count comes from commit metadata, so rows added to the table's files outside
    a commit are detected. Returns whether the run succeeded.
    """
    dq_report = quality.build_quality_report(table.read(commit.version), rules).first()
    before_count = table.commit_of(commit.base_version).row_count
    reconciled_df = reconcile.reconcile_counts(
        counts_df, before_count, dq_report.total_records
    )
    log_commit = append_record(
        audit_table, reconciled_df, job_name, run_time, dq_report.dq_status, marks
    )
    return _build_audit_result(job_name, audit_table, log_commit).passed


def _count_base_rows(table: VersionedTable, commit: Commit) -> int:
    return 0 if commit.base_version is None else table.read(commit.base_version).count()


def audit_declared(
    spark: SparkSession,
    target: Location,
    batch: Source,
    audit_log: Location,
    run_time: datetime,
    job_name: str = CHANGE_JOB_NAME,
    spec: TableSpec = CUSTOMERS,
    rules: Sequence[quality.Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Reconcile the operations declared in a change batch with the table's last two versions.

    This uses the source's raw counts, so it fails when the merge rejected or ignored an insert or
    a delete. The record also includes the data quality status of the current version.
    """
    table = open_table(spark, target)
    audit_table = open_table(spark, audit_log)
    current_commit = table.commit_of()
    with open_batch(spark, batch, spec.changes.columns) as (changes_df, loss_counts):
        counts_df = reconcile.count_raw_operations(changes_df)
        dq_report = quality.build_quality_report(
            table.read(current_commit.version), rules
        ).first()
        reconciled_df = reconcile.reconcile_counts(
            counts_df, _count_base_rows(table, current_commit), dq_report.total_records
        )
        log_commit = append_record(
            audit_table, reconciled_df, job_name, run_time, dq_report.dq_status
        )
    return _build_audit_result("audit_declared", audit_table, log_commit, **loss_counts)


def audit_applied(
    spark: SparkSession,
    target: Location,
    audit_log: Location,
    run_time: datetime,
    job_name: str = CHANGE_JOB_NAME,
    rules: Sequence[quality.Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Reconcile the last merge's metrics with the actual row counts before and after it.

    The record also includes the data quality status of the merged version.
    """
    table = open_table(spark, target)
    merge_commit = table.commit_of()
    if merge_commit.commit_type != MERGE:
        raise IncompatibleTableError(
            f"version {merge_commit.version} of {table.location} is not a merge"
        )
    dq_report = quality.build_quality_report(
        table.read(merge_commit.version), rules
    ).first()
    row_counts = _count_base_rows(table, merge_commit), dq_report.total_records
    reconciled_df = reconcile.reconcile_counts(
        get_merge_counts(spark, merge_commit), *row_counts
    )
    audit_table = open_table(spark, audit_log)
    log_commit = append_record(
        audit_table, reconciled_df, job_name, run_time, dq_report.dq_status
    )
    return _build_audit_result("audit_applied", audit_table, log_commit)


def audit_load(
    spark: SparkSession,
    audit_log: Location,
    job_name: str,
    run_time: datetime,
    *,
    offered: int,
    withheld: int,
    published: int,
    dq_status: str,
) -> Outcome:
    """Log a full load as ``offered`` inserts into an empty table and ``withheld`` deletes."""
    counts_df = build_counts_df(
        spark,
        source_count=offered,
        insert_count=offered,
        update_count=0,
        delete_count=withheld,
    )
    reconciled_df = reconcile.reconcile_counts(counts_df, 0, published)
    audit_table = open_table(spark, audit_log)
    return _build_audit_result(
        "audit_load",
        audit_table,
        append_record(audit_table, reconciled_df, job_name, run_time, dq_status),
    )
