"""Reference SQL for the reconciliation and audit log queries."""

from terrace.queries.common_sql import (
    ACTIONS,
    AFTER_ALL_FEEDS,
    AFTER_CHANGES,
    CHANGES,
    COLUMN_NAMES,
    REFRESH,
    RUN_TIME,
    SILVER,
    run_quality_checks,
    any_column_differs,
)

_TARGET_COUNTS = f"""(
    SELECT (SELECT count(*) FROM {SILVER}) AS target_before_count,
           (SELECT count(*) FROM {AFTER_CHANGES}) AS target_after_count)"""
_EXPECTED_COUNT = (
    "target_before_count + insert_count - delete_count AS expected_target_after_count"
)
_RECONCILIATION_STATUS = """
    if(expected_target_after_count = target_after_count, 'PASSED', 'FAILED')
        AS reconciliation_status"""
_RUNS_WINDOW = (
    "WINDOW runs AS (PARTITION BY job_name ORDER BY run_timestamp, record_id)"
)

DECLARED_RECONCILIATION = f"""
    SELECT 'CustomerCDCProcessing' AS job_name, source_count, target_before_count,
           target_after_count, {_EXPECTED_COUNT}, insert_count, update_count, delete_count,
           dq_status, {_RECONCILIATION_STATUS},
           if(dq_status = 'PASSED' AND reconciliation_status = 'PASSED', 'SUCCESS', 'FAILED')
               AS run_status,
           {RUN_TIME} AS run_timestamp
    FROM (SELECT count(*) AS source_count, count(*) FILTER (operation = 'I') AS insert_count,
                 count(*) FILTER (operation = 'U') AS update_count,
                 count(*) FILTER (operation = 'D') AS delete_count
          FROM customer_cdc)
    POSITIONAL JOIN {_TARGET_COUNTS} POSITIONAL JOIN {run_quality_checks(AFTER_CHANGES)}"""

APPLIED_RECONCILIATION = f"""
    SELECT (SELECT count(*) FROM customer_cdc) AS source_count,
           (SELECT count(*) FROM customer_cdc) - valid_count AS invalid_count,
           valid_count - net_count AS superseded_count, ignored_count, insert_count, update_count,
           delete_count, target_before_count, target_after_count, {_EXPECTED_COUNT}, {_RECONCILIATION_STATUS}
    FROM (SELECT count(operation) AS net_count,
                 count(*) FILTER (action = 'IGNORE') AS ignored_count,
                 count(*) FILTER (action = 'INSERT') AS insert_count,
                 count(*) FILTER (action = 'UPDATE') AS update_count,
                 count(*) FILTER (action = 'DELETE') AS delete_count
          FROM {ACTIONS})
    POSITIONAL JOIN (SELECT count(*) AS valid_count FROM {CHANGES}) POSITIONAL JOIN {_TARGET_COUNTS}"""

_DIFFERING_COLUMNS = ", ".join(
    f"if({any_column_differs('s', 't', (name,))}, '{name}', NULL)"
    for name in COLUMN_NAMES
)

ROW_DIFFERENCES = f"""
    SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
           CASE WHEN t.customer_id IS NULL THEN 'missing_in_target'
                WHEN s.customer_id IS NULL THEN 'missing_in_source' ELSE 'different' END AS finding,
           if(finding = 'different', concat_ws(',', {_DIFFERING_COLUMNS}), NULL) AS differing_columns,
           s.updated_at AS source_updated_at, t.updated_at AS target_updated_at
    FROM {REFRESH} s FULL JOIN {AFTER_ALL_FEEDS} t ON s.customer_id = t.customer_id
    WHERE {any_column_differs("s", "t")}"""

NEWEST_RUNS = """
    SELECT row_number() OVER (PARTITION BY job_name
                              ORDER BY run_timestamp DESC, record_id DESC)::INT AS recency, *
    FROM run_audit QUALIFY recency <= 20"""

CONTINUITY_BREAKS = f"""
    SELECT record_id, job_name, run_timestamp, target_before_count,
           lag(record_id) OVER runs AS previous_record_id,
           lag(target_after_count) OVER runs AS previous_after_count,
           target_before_count - previous_after_count AS unexplained_rows
    FROM run_audit {_RUNS_WINDOW} QUALIFY unexplained_rows <> 0"""

FAILURE_STREAKS = f"""
    SELECT job_name, arg_min(record_id, run_no) AS first_record_id,
           min(run_timestamp) AS started_at, count(*) AS failed_runs,
           count(*) FILTER (dq_status = 'FAILED') AS dq_failures,
           count(*) FILTER (reconciliation_status = 'FAILED') AS reconciliation_failures,
           arg_max_null(next_at, run_no) AS recovered_at
    FROM (SELECT *, row_number() OVER runs AS run_no, lead(run_timestamp) OVER runs AS next_at,
                 count(*) FILTER (run_status <> 'FAILED') OVER runs AS streak
          FROM run_audit {_RUNS_WINDOW})
    WHERE run_status = 'FAILED' GROUP BY job_name, streak"""

VOLUME_ALERTS = f"""
    SELECT record_id, job_name, run_timestamp, source_count, list_sort(recent)[4] AS usual_count,
           CASE WHEN source_count > 3 * usual_count THEN 'high'
                WHEN 3 * source_count < usual_count THEN 'low' END AS alert
    FROM (SELECT *, list(source_count) OVER (runs ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
                    AS recent
          FROM run_audit {_RUNS_WINDOW})
    WHERE len(recent) = 7 AND alert IS NOT NULL"""

JOB_STATES = """
    SELECT job_name, count(*) AS run_count, max(run_timestamp) AS last_run_at,
           max(run_timestamp) FILTER (run_status <> 'FAILED') AS last_success_at,
           (max(micros) - min(micros)) // 1000000 // nullif(run_count - 1, 0) AS usual_gap_seconds,
           (log_end - max(micros)) // 1000000 AS silent_seconds,
           CASE WHEN silent_seconds > 3 * usual_gap_seconds THEN 'overdue'
                WHEN last(run_status ORDER BY micros, record_id) = 'FAILED' THEN 'failing'
                ELSE 'healthy' END AS health
    FROM (SELECT *, epoch_us(run_timestamp) AS micros, max(micros) OVER () AS log_end
          FROM run_audit)
    GROUP BY job_name, log_end"""
