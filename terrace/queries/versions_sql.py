"""Reference SQL for the Silver versioning queries."""

from terrace.queries.common_sql import (
    AFTER_CHANGES,
    AFTER_UPSERTS,
    COLUMNS,
    NET_CHANGES,
    REFRESH,
    SILVER,
    apply_net_changes,
    any_column_differs,
    newest,
    of,
    valid_rows,
)

_VERSION_CTES = f"""
    v0 AS MATERIALIZED {SILVER},
    v1 AS MATERIALIZED {AFTER_UPSERTS},
    v2 AS MATERIALIZED {apply_net_changes("v1", NET_CHANGES)},
    v3 AS MATERIALIZED {REFRESH}"""


def _commit_summary_sql(version: int, commit_type: str) -> str:
    base_snapshot = f"v{version - 1}" if version else "(FROM v0 WHERE false)"
    return f"""
        SELECT {version}::BIGINT AS table_version, '{commit_type}' AS commit_type,
               nullif({version - 1}, -1)::BIGINT AS base_version,
               count(b.customer_id) AS row_count,
               count(*) FILTER (a.customer_id IS NULL) AS rows_added,
               count(*) FILTER (a.customer_id = b.customer_id AND {any_column_differs("a", "b")})
                   AS rows_changed,
               count(*) FILTER (b.customer_id IS NULL) AS rows_removed,
               {version} = 3 AS is_current
        FROM {base_snapshot} a FULL JOIN v{version} b ON a.customer_id = b.customer_id"""


COMMITS = f"WITH {_VERSION_CTES}" + " UNION ALL ".join(
    _commit_summary_sql(*commit)
    for commit in enumerate(("WRITE", "MERGE", "MERGE", "WRITE"))
)

# If a customer's first row has a null updated_at, it is never overwritten. Otherwise, keep the
# row with the latest updated_at, breaking ties by earliest batch.
SILVER_BEFORE_LAST_DAY = f"""
    WITH offers AS (
        SELECT {COLUMNS}, DATE '-infinity' AS batch_date FROM {SILVER}
        UNION ALL
        SELECT {COLUMNS}, batch_date
        FROM {newest(valid_rows("customer_upserts"), "customer_id, batch_date")}
        WHERE batch_date < (SELECT max(batch_date) FROM customer_upserts))
    SELECT {COLUMNS},
           (SELECT greatest(count(DISTINCT batch_date) - 1, 0) FROM customer_upserts)
               AS table_version
    FROM (SELECT *, batch_date = min(batch_date) OVER (PARTITION BY customer_id)
                    AND updated_at IS NULL AS stuck
          FROM offers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY stuck DESC, updated_at DESC NULLS LAST, batch_date) = 1"""

NET_ROW_CHANGES = f"""
    WITH {_VERSION_CTES}
    SELECT if(v2.customer_id IS NULL, 'delete', 'update_before') AS change_type, {of("v0")}
    FROM v0 LEFT JOIN v2 ON v0.customer_id = v2.customer_id WHERE {any_column_differs("v0", "v2")}
    UNION ALL
    SELECT if(v0.customer_id IS NULL, 'insert', 'update_after'), {of("v2")}
    FROM v2 LEFT JOIN v0 ON v0.customer_id = v2.customer_id WHERE {any_column_differs("v0", "v2")}"""

RESTORED_SILVER = f"""
    SELECT {of("a")}, 2::BIGINT AS table_version,
           CASE WHEN b.customer_id IS NULL THEN 'reinstated'
                WHEN {any_column_differs("a", "b")} THEN 'reverted' ELSE 'untouched' END AS restore_effect
    FROM {SILVER} a LEFT JOIN {AFTER_CHANGES} b ON a.customer_id = b.customer_id"""

_FEEDS = [
    f"customer_{feed}" for feed in ("extract", "increment", "upserts", "cdc", "refresh")
]
_STORES = {
    **{feed: feed for feed in _FEEDS},
    "silver_v0": SILVER,
    "silver_v1": AFTER_UPSERTS,
    "gold": AFTER_UPSERTS,
}
_STORED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS store_name, customer_id, lower(trim(email, ' ')) AS address FROM {source}"
    for name, source in _STORES.items()
)

ERASED_ROWS = f"""
    WITH subjects AS MATERIALIZED (SELECT customer_id FROM {NET_CHANGES} WHERE operation = 'D'),
    stored AS MATERIALIZED ({_STORED_ROWS}),
    addresses AS (
        SELECT address FROM stored
        WHERE store_name IN {_FEEDS} AND customer_id IS NOT NULL AND '@' IN address
              AND address <> 'noemail@unknown.invalid'
        GROUP BY 1 HAVING bool_and(customer_id IN (FROM subjects))),
    fates AS (
        SELECT store_name,
               CASE WHEN customer_id IN (FROM subjects) THEN 'id'
                    WHEN customer_id IS NULL AND address IN (FROM addresses) THEN 'email'
                    ELSE 'kept' END AS fate
        FROM stored
        UNION ALL
        SELECT 'match_reviews',
               if(left_customer_id IN (FROM subjects) OR right_customer_id IN (FROM subjects),
                  'id', 'kept')
        FROM match_reviews)
    SELECT store_name, count(fate) AS rows_before, count(*) FILTER (fate = 'id') AS erased_by_id,
           count(*) FILTER (fate = 'email') AS erased_by_email,
           count(*) FILTER (fate = 'kept') AS rows_after
    FROM (SELECT unnest({[*_STORES, "match_reviews"]}) AS store_name)
    LEFT JOIN fates USING (store_name) GROUP BY 1"""
