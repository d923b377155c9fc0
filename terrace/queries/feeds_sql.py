"""Reference SQL for the exact (non-approximate) change feed queries."""

from terrace.queries.common_sql import (
    ATTRIBUTE_NAMES,
    ATTRIBUTES,
    CHANGES,
    COLUMNS,
    SILVER_AND_CHANGES,
    ORDER_BY_LATEST,
    SILVER,
    STANDARDISED,
    any_column_differs,
    union_silver_with_changes,
)

_DISTINCT_RECORDS = f"(SELECT DISTINCT * FROM {CHANGES})"

_TIMELINE_CTE = f"""
    timeline AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at, record_id) AS n
        FROM {_DISTINCT_RECORDS} WHERE updated_at IS NOT NULL)"""
_CONSECUTIVE_WRITES = """
    timeline a JOIN timeline b ON a.customer_id = b.customer_id AND a.n + 1 = b.n
    AND a.operation <> 'D' AND b.operation <> 'D'"""
_EARLIER_ARRIVALS_WINDOW = """
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _validity_periods_sql(records_sql: str) -> str:
    return f"""
        WITH moments AS (
            FROM {records_sql} WHERE updated_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at {ORDER_BY_LATEST}) = 1),
        turns AS (
            FROM moments WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
            QUALIFY operation = 'D' OR coalesce(lag(operation) OVER w, 'D') = 'D'
                 OR row({ATTRIBUTES}) IS DISTINCT FROM lag(row({ATTRIBUTES})) OVER w)
        SELECT customer_id, {ATTRIBUTES}, updated_at AS valid_from,
               lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
               valid_to IS NULL AS is_current
        FROM turns QUALIFY operation <> 'D'"""


VALIDITY_PERIODS = _validity_periods_sql(SILVER_AND_CHANGES)

_BEFORE_LAST_DAY = (
    f"(FROM {CHANGES} WHERE batch_date < (SELECT max(batch_date) FROM customer_cdc))"
)

UPDATED_PERIODS = f"""
    SELECT a.*, CASE WHEN b.valid_from IS NULL THEN 'INSERT'
                     WHEN {any_column_differs("a", "b", (*ATTRIBUTE_NAMES, "valid_to"))} THEN 'UPDATE'
                     ELSE 'KEEP' END AS action
    FROM ({VALIDITY_PERIODS}) a
    LEFT JOIN ({_validity_periods_sql(union_silver_with_changes(_BEFORE_LAST_DAY))}) b USING (customer_id, valid_from)"""

RECOVERED_CHANGES = f"""
    WITH incomplete AS (
        SELECT DISTINCT record_id, {COLUMNS}, upper(trim(operation, ' ')) AS operation
        FROM (SELECT {STANDARDISED} FROM customer_cdc)
        WHERE email IS NULL AND upper(trim(operation, ' ')) IN ('I', 'U')),
    donors AS (
        SELECT customer_id, updated_at, record_id, operation, email FROM {CHANGES}
        UNION SELECT customer_id, updated_at, NULL, 'I', email FROM {SILVER})
    SELECT i.* REPLACE (d.email AS email), d.record_id AS donor_record_id
    FROM incomplete i JOIN donors d ON d.customer_id = i.customer_id
    WHERE d.updated_at < i.updated_at
       OR d.updated_at = i.updated_at AND coalesce(d.record_id < i.record_id, true)
    QUALIFY d.operation <> 'D' AND 1 = row_number() OVER (
        PARTITION BY i.record_id ORDER BY d.updated_at DESC, d.record_id DESC NULLS LAST)"""

CUSTOMERS_PER_DAY = f"""
    SELECT batch_date AS as_of_date, state, count(*) AS customer_count,
           count(*) FILTER (status = 'ACTIVE') AS active_count
    FROM (FROM (SELECT DISTINCT batch_date FROM customer_cdc)
          JOIN {SILVER_AND_CHANGES} ON updated_at::DATE <= batch_date
          QUALIFY row_number() OVER (PARTITION BY batch_date, customer_id {ORDER_BY_LATEST}) = 1)
    WHERE operation <> 'D' GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
    WITH {_TIMELINE_CTE}
    SELECT b.updated_at::DATE AS change_date, a.status AS from_status, b.status AS to_status,
           count(*) AS transition_count, count(DISTINCT b.customer_id) AS customer_count
    FROM {_CONSECUTIVE_WRITES} WHERE a.status IS DISTINCT FROM b.status GROUP BY ALL"""


def _change_counts_sql(
    column_name: str, changed_condition: str, nulled_condition: str
) -> str:
    return f"""
        SELECT '{column_name}' AS column_name, count(*) AS compared_count,
               count(*) FILTER ({changed_condition}) AS update_count,
               count(*) FILTER ({nulled_condition}) AS erased_count
        FROM {_CONSECUTIVE_WRITES} WHERE b.operation = 'U'"""


_ATTRIBUTE_CHANGE_COUNTS = [
    _change_counts_sql(
        name,
        any_column_differs("a", "b", (name,)),
        f"a.{name} IS NOT NULL AND b.{name} IS NULL",
    )
    for name in ATTRIBUTE_NAMES
]
_NO_CHANGE_COUNTS = _change_counts_sql(
    "none", f"NOT {any_column_differs('a', 'b', ATTRIBUTE_NAMES)}", "false"
)

CHANGED_COLUMNS = f"WITH {_TIMELINE_CTE}" + " UNION ALL ".join(
    [*_ATTRIBUTE_CHANGE_COUNTS, _NO_CHANGE_COUNTS]
)

LATENESS = f"""
    SELECT batch_date, count(*) AS change_count,
           count(*) FILTER (updated_at IS NULL) AS undated_count,
           count(*) FILTER (updated_at::DATE < batch_date) AS late_count,
           count(*) FILTER (updated_at < newest_seen) AS out_of_order_count,
           max(batch_date - updated_at::DATE)::INT AS max_days_late
    FROM (SELECT *, max(updated_at) OVER earlier AS newest_seen
          FROM {_DISTINCT_RECORDS} {_EARLIER_ARRIVALS_WINDOW})
    GROUP BY batch_date"""

LIFECYCLE_VIOLATIONS = f"""
    SELECT record_id, customer_id, batch_date,
           CASE WHEN present AND operation = 'I' THEN 'insert_of_present'
                WHEN NOT present AND operation = 'U' THEN 'update_of_absent'
                WHEN NOT present AND operation = 'D' THEN 'delete_of_absent' END AS fault,
           previous_record_id
    FROM (SELECT *, max(record_id) OVER earlier AS previous_record_id,
                 coalesce(last_value(nullif(operation, 'U') IGNORE NULLS) OVER earlier = 'I',
                          customer_id IN (SELECT customer_id FROM {SILVER})) AS present
          FROM {_DISTINCT_RECORDS} {_EARLIER_ARRIVALS_WINDOW})
    WHERE fault IS NOT NULL"""
