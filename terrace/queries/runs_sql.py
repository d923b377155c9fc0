"""Reference SQL for the end-to-end queries."""

from terrace.queries.bronze_sql import BRONZE_ROWS
from terrace.queries.common_sql import (
    AFTER_ALL_FEEDS,
    CHANGES,
    GOLD_COLUMNS,
    run_quality_checks,
    clean_and_deduplicate,
    newest,
    build_replay_ctes,
)

_LAYER_CTES = f"""
    bronze AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS record_id FROM ({BRONZE_ROWS})),
    silver AS MATERIALIZED {clean_and_deduplicate("bronze")}"""

TASK_RESULTS = f"""
    WITH {_LAYER_CTES}
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS task_no,
           unnest(['bronze_ingest', 'silver_load', 'versioned_silver_load', 'gold_customers',
                   'quality_gate', 'reconciliation_audit']) AS task_name,
           unnest(['SUCCESS', 'SUCCESS', 'SUCCESS', 'SUCCESS', if(passed, 'SUCCESS', 'FAILED'),
                   if(passed, 'SUCCESS', 'SKIPPED')]) AS task_status,
           unnest([(SELECT count(*) FROM bronze), total_records, total_records, total_records,
                   total_records, if(passed, 1, NULL)]) AS row_count,
           unnest([NULL, NULL, NULL, NULL, total_violations, NULL]) AS violations
    FROM (SELECT *, dq_status = 'PASSED' AS passed FROM {run_quality_checks("silver")})"""

GOLD_FROM_FILES = f"WITH {_LAYER_CTES} SELECT {GOLD_COLUMNS}, 1::BIGINT AS silver_versions FROM silver"

GOLD_FROM_ALL_FEEDS = f"SELECT {GOLD_COLUMNS} FROM {AFTER_ALL_FEEDS}"

DAILY_GOLD_TRANSITIONS = f"""
    WITH RECURSIVE {build_replay_ctes(newest(CHANGES, "customer_id, batch_date"), "batch_date")},
    standings AS MATERIALIZED (
        SELECT customer_id, step, image,
               CASE WHEN image IS NULL THEN 'absent'
                    WHEN image.email = '' OR image.status NOT IN ('ACTIVE', 'INACTIVE')
                         OR image.signup_date IS NULL THEN 'held' ELSE 'gold' END AS standing
        FROM states),
    moves AS (
        SELECT batch_date, a.standing AS was, b.standing AS now
        FROM steps s JOIN standings b USING (customer_id, step)
        JOIN standings a ON a.customer_id = s.customer_id AND a.step = s.step - 1
        WHERE a.image IS DISTINCT FROM b.image),
    days AS (
        SELECT batch_date, count(*) FILTER (now = 'held') - count(*) FILTER (was = 'held') AS held,
               count(*) FILTER (now = 'gold') - count(*) FILTER (was = 'gold') AS gold,
               count(*) FILTER (was = 'absent' AND now = 'gold') AS gold_inserted,
               count(*) FILTER (was = 'held' AND now = 'gold') AS gold_released,
               count(*) FILTER (was = 'gold' AND now = 'gold') AS gold_updated,
               count(*) FILTER (was = 'gold' AND now = 'absent') AS gold_deleted,
               count(*) FILTER (was = 'gold' AND now = 'held') AS gold_withdrawn
        FROM (SELECT DISTINCT batch_date FROM customer_cdc) LEFT JOIN moves USING (batch_date)
        GROUP BY 1),
    sizes AS (
        SELECT batch_date,
               (SELECT count(*) FROM standings WHERE step = 0 AND standing = 'held')
               + sum(held) OVER (ORDER BY batch_date)::BIGINT AS held_rows,
               (SELECT count(*) FROM standings WHERE step = 0 AND standing = 'gold')
               + sum(gold) OVER (ORDER BY batch_date)::BIGINT AS gold_rows
        FROM days)
    SELECT batch_date, held_rows + gold_rows AS silver_rows, held_rows, gold_rows,
           days.* EXCLUDE (batch_date, held, gold), 'SUCCESS' AS run_status
    FROM days JOIN sizes USING (batch_date)"""
