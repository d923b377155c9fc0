"""Query the audit log for recent runs, unaudited changes, failure streaks and volume anomalies.

Each job's runs are ordered by timestamp, then by the order in which they were logged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from terrace.functions.comparison import FAILED
from terrace.functions.names import listed
from terrace.operators.dedupe import top_per_key
from terrace.operators.sequences import Sequences, last_non_null, trailing_values

_JOB_KEYS = ["job_name"]
_RUN_ORDER = ["run_timestamp", "record_id"]


def get_latest_runs(audit_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return each job's latest runs, ranked by ``recency`` with 1 as the newest."""
    ranked_df = top_per_key(
        audit_log, _JOB_KEYS, listed(_RUN_ORDER, "{} DESC"), limit, "recency"
    )
    return ranked_df.select("recency", *audit_log.columns)


def find_continuity_breaks(audit_log: DataFrame) -> DataFrame:
    """Find runs whose starting row count differs from the previous run's ending row count."""
    previous_run = last_non_null(struct("record_id", "target_after_count"))
    runs = (
        Sequences.of(audit_log, _JOB_KEYS, _RUN_ORDER)
        .look_back(previous=previous_run)
        .rows
    )
    before_count = col("target_before_count")
    previous_after_count = col("previous.target_after_count")
    return runs.where(before_count != previous_after_count).select(
        "record_id",
        "job_name",
        "run_timestamp",
        before_count,
        col("previous.record_id").alias("previous_record_id"),
        previous_after_count.alias("previous_after_count"),
        (before_count - previous_after_count).alias("unexplained_rows"),
    )


def find_failure_streaks(audit_log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs, with its causes and recovery time.

    Failures are grouped into streaks by the next run that did not fail.
    """
    is_failed = col("run_status") == FAILED
    recovery = when(~is_failed, struct(*_RUN_ORDER))
    runs = (
        Sequences.of(audit_log, _JOB_KEYS, _RUN_ORDER)
        .look_ahead(recovery=recovery)
        .rows
    )
    streaks = (
        runs.where(is_failed)
        .groupBy("job_name", "recovery")
        .agg(
            F.min(struct(*_RUN_ORDER)).alias("first"),
            count("*").alias("failed_runs"),
            count_if(col("dq_status") == FAILED).alias("dq_failures"),
            count_if(col("reconciliation_status") == FAILED).alias(
                "reconciliation_failures"
            ),
        )
    )
    return streaks.select(
        "job_name",
        col("first.record_id").alias("first_record_id"),
        col("first.run_timestamp").alias("started_at"),
        "failed_runs",
        "dq_failures",
        "reconciliation_failures",
        col("recovery.run_timestamp").alias("recovered_at"),
    )


def find_volume_anomalies(
    audit_log: DataFrame, lookback_runs: int = 7, factor: int = 3
) -> DataFrame:
    """Find runs whose batch was more than ``factor`` times larger or smaller than the baseline.

    The baseline is the median of the previous ``lookback_runs`` runs (the upper median for an
    even count). Runs with less history are skipped.
    """
    batch_size = col("source_count")
    runs = (
        Sequences.of(audit_log, _JOB_KEYS, _RUN_ORDER)
        .look_back(recent=trailing_values(batch_size, lookback_runs))
        .rows
    )
    eligible_runs = runs.where(size("recent") == lookback_runs).select(
        "record_id",
        "job_name",
        "run_timestamp",
        batch_size,
        get(sort_array("recent"), lookback_runs // 2).alias("usual_count"),
    )
    baseline = col("usual_count")
    alert = when(batch_size > factor * baseline, "high").when(
        factor * batch_size < baseline, "low"
    )
    return eligible_runs.withColumn("alert", alert).where(col("alert").isNotNull())


def summarize_job_health(audit_log: DataFrame, overdue_factor: int = 3) -> DataFrame:
    """Return one row per job with its health as of the latest run in the entire log.

    A job is 'overdue' if it has not run for more than ``overdue_factor`` times its mean interval
    between runs. Otherwise it is 'failing' or 'healthy', depending on its last run.
    """
    jobs = audit_log.groupBy(*_JOB_KEYS).agg(
        count("*").alias("run_count"),
        F.min("run_timestamp").alias("first_run_at"),
        F.max("run_timestamp").alias("last_run_at"),
        expr(
            f"max(run_timestamp) FILTER (WHERE run_status != '{FAILED}') AS last_success_at"
        ),
        max_by("run_status", struct(*_RUN_ORDER)).alias("last_status"),
    )
    return jobs.withColumn(
        "log_end", audit_log.agg(F.max("run_timestamp")).scalar()
    ).selectExpr(
        *_JOB_KEYS,
        "run_count",
        "last_run_at",
        "last_success_at",
        "bigint(last_run_at - first_run_at) DIV nullif(run_count - 1, 0) AS usual_gap_seconds",
        "bigint(log_end - last_run_at) AS silent_seconds",
        f"""CASE
            WHEN silent_seconds > {overdue_factor} * usual_gap_seconds THEN 'overdue'
            WHEN last_status = '{FAILED}' THEN 'failing'
            ELSE 'healthy'
        END AS health""",
    )
