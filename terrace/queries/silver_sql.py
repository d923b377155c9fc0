"""Reference SQL for the Silver queries."""

from terrace.queries.common_sql import (
    AFTER_INCREMENT,
    COLUMN_NAMES,
    COLUMNS,
    IS_VALID_CHANGE,
    IS_VALID_ROW,
    RUN_TIME,
    SILVER,
    newest,
    valid_rows,
)

SILVER_WITH_PROCESSED_AT = f"SELECT *, {RUN_TIME} AS processed_at FROM {SILVER}"

FIRST_SILVER_VERSION = f"SELECT *, 0::BIGINT AS table_version FROM {SILVER}"

SILVER_WITH_INCREMENT = f"SELECT *, {RUN_TIME} AS processed_at FROM {AFTER_INCREMENT}"

DROPPED_RECORDS = f"""
    FROM (
        SELECT r.record_id, r.customer_id,
               CASE WHEN r.customer_id IS NULL THEN 'null_customer_id'
                    WHEN r.email IS NULL THEN 'null_email'
                    WHEN r.record_id <> kept.record_id THEN 'superseded'
                    ELSE 'repeated' END AS reason,
               copies - if(reason = 'repeated', 1, 0) AS dropped_rows,
               kept.record_id AS kept_record_id
        FROM (SELECT record_id, customer_id, email, count(*) AS copies
              FROM customer_extract GROUP BY ALL) r
        LEFT JOIN {newest(valid_rows("customer_extract"))} kept USING (customer_id))
    WHERE dropped_rows > 0"""

DUPLICATE_KEYS = f"""
    SELECT customer_id, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
           max(updated_at) AS latest_updated_at,
           count(DISTINCT row({COLUMNS})) FILTER (updated_at IS NOT DISTINCT FROM latest)
               AS latest_variants
    FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS latest
          FROM customer_extract)
    GROUP BY customer_id HAVING count(*) > 1"""


def _column_profile_sql(name: str) -> str:
    string_metrics = f"""
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({name}, ' ') <> '' AND ({name} LIKE ' %' OR {name} LIKE '% '))
            AS padded_count,
        max(length({name}))::INT AS max_length"""
    if name in ("customer_id", "signup_date", "updated_at"):
        string_metrics = ""
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               {string_metrics}
        FROM customer_extract"""


COLUMN_PROFILE = " UNION ALL BY NAME ".join(map(_column_profile_sql, COLUMN_NAMES))


def _reconciliation_sql(feed: str) -> str:
    is_valid = IS_VALID_CHANGE if feed == "cdc" else IS_VALID_ROW
    return f"""
        SELECT 'customer_{feed}' AS feed, count(*) AS input_rows,
               count(*) FILTER (NOT valid) AS rejected_rows,
               count(*) FILTER (valid) - count(DISTINCT record_id) FILTER (valid) AS repeated_rows,
               count(DISTINCT record_id) FILTER (valid) - count(DISTINCT customer_id) FILTER (valid)
                   AS superseded_rows,
               count(DISTINCT customer_id) FILTER (valid) AS kept_rows
        FROM (SELECT *, {is_valid} AS valid FROM customer_{feed})"""


ROW_COUNT_RECONCILIATION = " UNION ALL ".join(
    map(_reconciliation_sql, ("extract", "increment", "upserts", "cdc", "refresh"))
)
