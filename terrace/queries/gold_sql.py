"""Reference SQL for the Gold queries."""

from terrace.queries.common_sql import (
    ACTIONS,
    AFTER_CHANGES,
    GOLD,
    GOLD_COLUMNS,
    SILVER,
    group_counts,
    group_memberships,
)

GOLD_ROWS = f"FROM {GOLD}"

VALID_GOLD_ROWS = f"""
    FROM {GOLD}
    WHERE email <> '' AND coalesce(status IN ('ACTIVE', 'INACTIVE'), true)
      AND signup_date IS NOT NULL"""

REFRESHED_GOLD_ROWS = f"""
    SELECT {GOLD_COLUMNS}, if(action IN ('INSERT', 'UPDATE'), action, 'KEEP') AS refresh_action
    FROM {AFTER_CHANGES} JOIN {ACTIONS} USING (customer_id)"""

GROUP_MOVEMENTS = f"""
    SELECT dimension, group_value, count(*) FILTER (was_in) AS count_before,
           count(*) FILTER (NOT was_in) AS entered, count(*) FILTER (NOT is_in) AS exited,
           count(*) FILTER (is_in) AS count_after
    FROM (SELECT customer_id, dimension, group_value,
                 bool_or(NOT later) AS was_in, bool_or(later) AS is_in
          FROM (SELECT *, false AS later FROM {group_memberships(SILVER)}
                UNION ALL SELECT *, true FROM {group_memberships(AFTER_CHANGES)})
          GROUP BY ALL)
    GROUP BY ALL"""

EXPORTED_ROWS = f"""
    SELECT row_number() OVER (ORDER BY customer_id) AS export_position,
           * REPLACE (nullif(full_name, '') AS full_name, nullif(email, '') AS email,
                      nullif(city, '') AS city, nullif(state, '') AS state,
                      nullif(country, '') AS country, nullif(status, '') AS status)
    FROM {GOLD}"""

GROUP_COUNTS = f"FROM {group_counts(SILVER)}"

LARGEST_GROUPS = f"""
    SELECT dimension,
           row_number() OVER (PARTITION BY dimension
                              ORDER BY customer_count DESC, group_value NULLS LAST)::INT
               AS group_rank,
           group_value, customer_count
    FROM {group_counts(SILVER)} QUALIFY group_rank <= 20"""

GEOGRAPHY = f"""
    SELECT CASE grouping(country, state, city)
                WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END
               AS geo_level,
           country, state, city, count(*) AS customer_count,
           count(*) FILTER (is_active) AS active_count,
           active_count / customer_count AS active_share,
           avg(customer_age_in_days) AS mean_age_in_days
    FROM {GOLD} GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0"""

COHORTS = f"""
    SELECT country, signup_year, count(*) AS customer_count,
           count(*) FILTER (is_active) AS active_count,
           active_count / customer_count AS active_share,
           sum(count(*)) OVER (PARTITION BY country ORDER BY signup_year)::BIGINT
               AS cumulative_customers
    FROM {GOLD} WHERE signup_year IS NOT NULL GROUP BY country, signup_year"""
