"""Reference SQL for the output of the streaming queries once all input is processed."""

from terrace.queries.common_sql import (
    CHANGES,
    COLUMNS,
    SILVER_AND_CHANGES,
    ORDER_BY_LATEST,
    SILVER,
    clean_and_deduplicate,
    group_counts,
    upsert_latest,
    newest,
    build_replay_ctes,
)

LATEST_CUSTOMERS = (
    f"FROM {upsert_latest(SILVER, clean_and_deduplicate('customer_upserts'))}"
)

SILVER_AFTER_DAILY_CHANGES = f"""
    WITH RECURSIVE {build_replay_ctes(newest(CHANGES, "customer_id, batch_date"), "batch_date")}
    FROM final"""

DISTINCT_CHANGES = f"SELECT DISTINCT {COLUMNS}, operation FROM {CHANGES}"

HOURLY_OPERATIONS = f"""
    SELECT date_trunc('hour', updated_at) AS window_start,
           count(DISTINCT record_id) FILTER (operation = 'I') AS insert_count,
           count(DISTINCT record_id) FILTER (operation = 'U') AS update_count,
           count(DISTINCT record_id) FILTER (operation = 'D') AS delete_count
    FROM {CHANGES} WHERE batch_date - updated_at::DATE <= 2 GROUP BY 1"""

_CURRENT_CUSTOMERS = f"""(
    FROM {SILVER_AND_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1
        AND operation <> 'D')"""

LIVE_GROUP_COUNTS = f"FROM {group_counts(_CURRENT_CUSTOMERS)}"
