"""End-to-end jobs that load source data through all warehouse layers in one Spark application."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from terrace.customers import CUSTOMERS
from terrace.errors import RunCancelledError, TerraceError
from terrace.functions.comparison import FAILED, PASSED, SKIPPED, SUCCESS
from terrace.functions.literals import create_literal_df
from terrace.operators.cleanse import valid_rows
from terrace.operators.merge import upsert_by_union
from terrace.plans.audit import audit_load
from terrace.plans.bronze import ingest_bronze
from terrace.plans.gold import publish_gold
from terrace.plans.merges import apply_changes, merge_upserts
from terrace.plans.outcome import Outcome, finish, logger
from terrace.plans.quality import check_quality
from terrace.plans.silver import load_silver, publish_silver
from terrace.plans.warehouse import Warehouse
from terrace.sources.inputs import BatchInputs, Source, read_table
from terrace.sources.versioned import Commit, VersionedTable

_RUN_LOG_COLUMNS = {
    "run_id": "string",
    "task_no": "int",
    "task_name": "string",
    "task_status": "string",
    "row_count": "bigint",
    "violations": "bigint",
}


def _write_result(table: VersionedTable, commit: Commit) -> dict:
    return {"task_status": SUCCESS, "row_count": commit.row_count}


def _quality_gate_result(table: VersionedTable, commit: Commit) -> dict:
    report = table.read_appended(commit).first()
    return {
        "task_status": SUCCESS if report.dq_status == PASSED else FAILED,
        "row_count": report.total_records,
        "violations": report.total_violations,
    }


def _audit_result(table: VersionedTable, commit: Commit) -> dict:
    return {
        "task_status": table.read_appended(commit).first().run_status,
        "row_count": 1,
    }


@dataclass(frozen=True)
class _Task:
    """A job that ends by committing to ``output``. Its result is derived from that commit."""

    name: str
    output: str
    job: Callable[[VersionedTable], Outcome]
    result: Callable[[VersionedTable, Commit], dict] = _write_result


def _build_tasks(
    spark: SparkSession, source: Source, paths: Warehouse, run_time: datetime
) -> list[_Task]:
    def run_audit(audit_log: VersionedTable) -> Outcome:
        return audit_load(
            spark,
            audit_log,
            "scheduled_load",
            run_time,
            offered=read_table(spark, paths.silver).count(),
            withheld=0,
            published=read_table(spark, paths.versioned_silver).count(),
            dq_status=PASSED,
        )

    file_report = paths.file_report
    versioned_silver = paths.versioned_silver
    as_of = run_time.date()
    return [
        _Task(
            "bronze_ingest",
            paths.bronze,
            lambda t: ingest_bronze(spark, source, t, file_report),
        ),
        _Task(
            "silver_load",
            paths.silver,
            lambda t: load_silver(spark, paths.bronze, t, run_time),
        ),
        _Task(
            "versioned_silver_load",
            versioned_silver,
            lambda t: publish_silver(spark, paths.silver, t),
        ),
        _Task(
            "gold_customers",
            paths.gold,
            lambda t: publish_gold(
                spark, versioned_silver, t, as_of, paths.gold_counts
            ),
        ),
        _Task(
            "quality_gate",
            paths.quality_reports,
            lambda t: check_quality(spark, versioned_silver, t),
            _quality_gate_result,
        ),
        _Task("reconciliation_audit", paths.audit_log, run_audit, _audit_result),
    ]


def run_scheduled_load(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    run_time: datetime,
    should_stop: Callable[[str], bool] | None = None,
) -> Outcome:
    """Load raw CSV through to Gold, then run the quality gate and audit.

    Returns one row for each of the six tasks. If a task fails, the remaining ones are skipped.

    ``run_time`` identifies the run, and each task's commit is tagged with the run ID. The commit
    doubles as a checkpoint, so a task's output and its completion are recorded atomically.
    Rerunning with the same ``run_time`` resumes after the last committed task.

    Args:
        should_stop: Called with the task name just before each task commits, e.g. to honour a
            maintenance window. If it returns True, the run raises ``RunCancelledError``.
    """
    paths = Warehouse(warehouse)
    run_id = run_time.isoformat()

    def run_task(task: _Task) -> dict:
        def raise_if_cancelled() -> None:
            if should_stop and should_stop(task.name):
                raise RunCancelledError(
                    f"run {run_id} stopped before {task.name} committed"
                )

        tags = {"run_id": run_id}
        table = VersionedTable(
            spark, task.output, tags=tags, before_commit=raise_if_cancelled
        )
        if existing_commit := table.find(tags):
            logger.info("%s was finished by an earlier attempt", task.name)
            return task.result(table, existing_commit)
        try:
            task.job(table)
        except RunCancelledError:
            raise
        except (TerraceError, PySparkException, Py4JJavaError):
            logger.exception("%s failed", task.name)
            return {"task_status": FAILED}
        return task.result(table, table.commit_of())

    log_entries, all_succeeded = [], True
    for task_no, task in enumerate(
        _build_tasks(spark, source, paths, run_time), start=1
    ):
        result = run_task(task) if all_succeeded else {"task_status": SKIPPED}
        all_succeeded = result["task_status"] == SUCCESS
        log_entries.append(
            {"run_id": run_id, "task_no": task_no, "task_name": task.name, **result}
        )
    run_log = VersionedTable(spark, paths.run_log)
    log_commit = run_log.append(create_literal_df(spark, log_entries, _RUN_LOG_COLUMNS))
    success_count = sum(entry["task_status"] == SUCCESS for entry in log_entries)
    result_df = run_log.read_appended(log_commit).drop("run_id")
    return finish(
        "run_scheduled_load",
        result_df,
        passed=all_succeeded,
        tasks_succeeded=success_count,
    )


def load_all_feeds(
    spark: SparkSession,
    extract: Source,
    increment: Source,
    upserts: Source,
    changes: Source,
    warehouse: str,
    run_time: datetime,
) -> Outcome:
    """Load a full extract, apply an increment, upserts and a CDC batch, then publish Gold.

    Commits three Silver versions: the extract plus increment, the upserts, and the CDC batch. All
    four inputs are validated against the table schema before anything is written.
    """
    paths, spec = Warehouse(warehouse), CUSTOMERS
    silver_table = VersionedTable(spark, paths.versioned_silver)
    with BatchInputs(spark) as inputs:
        base_df, increment_df, upserts_df = (
            inputs.rows(source, spec.columns)
            for source in (extract, increment, upserts)
        )
        changes_df = inputs.rows(changes, spec.changes.columns)
        valid_dfs = valid_rows(base_df, spec), valid_rows(increment_df, spec)
        silver_table.write(upsert_by_union(*valid_dfs, spec), keys=spec.keys)
        merge_upserts(spark, silver_table, upserts_df)
        apply_changes(spark, silver_table, changes_df)
    result = publish_gold(spark, silver_table, paths.gold, run_time.date())
    return finish(
        "load_all_feeds",
        result.rows,
        passed=result.passed,
        **result.counts,
        **inputs.lost,
    )
