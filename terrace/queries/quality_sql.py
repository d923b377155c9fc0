"""Reference SQL for the data quality queries."""

from terrace.queries.common_sql import (
    CHANGES,
    SILVER,
    run_quality_checks,
    newest,
    valid_rows,
)

SILVER_REPORT = f"FROM {run_quality_checks(SILVER)}"

DAILY_REPORTS = f"FROM {run_quality_checks('customer_upserts', by='batch_date')}"

RULE_VIOLATIONS = f"""
    WITH silver AS MATERIALIZED {newest(valid_rows("customer_extract"))}
    SELECT customer_id, 'null_email' AS check_name, email AS found_value, record_id
    FROM silver WHERE email = ''
    UNION ALL
    SELECT customer_id, 'invalid_status', status, record_id
    FROM silver WHERE status IS NULL OR status NOT IN ('ACTIVE', 'INACTIVE')
    UNION ALL
    SELECT customer_id, 'null_signup_date', NULL, record_id
    FROM silver WHERE signup_date IS NULL"""


def _unpivot_sql(source: str) -> str:
    return f"""(
        SELECT *, unnest(['country', 'state', 'status', 'email_domain']) AS column_name,
               unnest([country, state, status, string_split(address, '@')[-1]]) AS value
        FROM (SELECT *, if(contains(email, '@'),
                           nullif(lower(trim(email, ' ')), 'noemail@unknown.invalid'), NULL)
                        AS address
              FROM {source}))"""


DAILY_DRIFT = f"""
    WITH compared AS (
        SELECT d.*, coalesce(s.n, 0) AS usual,
               (SELECT greatest(count(*), 1) FROM {SILVER}) AS usual_total,
               sum(d.n) OVER (PARTITION BY batch_date, d.column_name)::BIGINT AS row_count
        FROM (SELECT batch_date, column_name, value, count(*) AS n
              FROM {_unpivot_sql(valid_rows("customer_upserts"))} GROUP BY ALL) d
        LEFT JOIN (SELECT column_name, value, count(*) AS n FROM {_unpivot_sql(SILVER)} GROUP BY ALL) s
               ON d.column_name = s.column_name AND d.value IS NOT DISTINCT FROM s.value)
    SELECT batch_date, column_name, row_count, count(*) FILTER (usual = 0) AS new_values,
           sum(if(gain > 0, n, 0)) / row_count - sum(if(gain > 0, usual, 0)) / usual_total
               AS shifted_share,
           first(value ORDER BY gain DESC, value DESC NULLS LAST) AS top_value,
           max(gain) AS top_gain
    FROM (SELECT *, n / row_count - usual / usual_total AS gain FROM compared)
    GROUP BY batch_date, column_name, row_count, usual_total"""


def _orphan_counts_sql(relation: str, child_sql: str, parent_sql: str) -> str:
    return f"""
        SELECT '{relation}' AS relation, count(*) AS child_rows,
               count(*) - count(c.key) AS null_key_rows,
               count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
               count(DISTINCT c.key) FILTER (p.key IS NULL) AS orphan_keys,
               (SELECT count(key) FROM (({parent_sql}) EXCEPT ({child_sql})) t(key)) AS childless_keys,
               if(orphan_rows = 0, 'PASSED', 'FAILED') AS check_status
        FROM ({child_sql}) c(key)
        LEFT JOIN (SELECT DISTINCT * FROM ({parent_sql})) p(key) ON c.key = p.key"""


_KNOWN_CUSTOMER_IDS = f"""
    SELECT customer_id FROM {SILVER}
    UNION SELECT customer_id FROM {valid_rows("customer_increment")}
    UNION SELECT customer_id FROM {valid_rows("customer_upserts")}
    UNION SELECT customer_id FROM {CHANGES} WHERE operation = 'I'"""

_RELATIONS = {
    "changes_to_customers": (
        f"SELECT customer_id FROM {CHANGES} WHERE operation <> 'I'",
        _KNOWN_CUSTOMER_IDS,
    ),
    "reviews_to_customers": (
        "SELECT unnest([left_customer_id, right_customer_id]) FROM match_reviews",
        f"SELECT customer_id FROM {SILVER}",
    ),
    "orders_to_buyers": (
        "SELECT o_custkey FROM orders",
        "SELECT c_custkey FROM customer",
    ),
    "lines_to_orders": (
        "SELECT l_orderkey FROM lineitem",
        "SELECT o_orderkey FROM orders",
    ),
}

ORPHAN_COUNTS = " UNION ALL ".join(
    _orphan_counts_sql(name, *queries) for name, queries in _RELATIONS.items()
)
