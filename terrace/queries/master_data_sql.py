"""Reference SQL for the email clustering and golden record queries."""

from terrace.queries.common_sql import COLUMNS, SILVER

_CLUSTER_CTES = """
    WITH RECURSIVE uses AS MATERIALIZED (
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
        FROM (SELECT customer_id, email FROM customer_extract
              UNION ALL SELECT customer_id, email FROM customer_cdc)
        WHERE customer_id IS NOT NULL),
    spokes AS MATERIALIZED (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub
        FROM uses WHERE contains(address, '@') AND address <> 'noemail@unknown.invalid'),
    links AS MATERIALIZED (
        SELECT customer_id AS here, hub AS there FROM spokes
        UNION SELECT hub, customer_id FROM spokes),
    reached AS (
        SELECT customer_id, customer_id AS origin FROM uses
        UNION
        SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there),
    clusters AS (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY 1)"""

EMAIL_CLUSTERS = f"""{_CLUSTER_CTES}
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters"""

GOLDEN_RECORDS = f"""{_CLUSTER_CTES}
    SELECT cluster_id, {COLUMNS}, count(*) OVER cluster AS account_count,
           min(signup_date) OVER cluster AS first_signup_date
    FROM {SILVER} JOIN clusters USING (customer_id)
    WINDOW cluster AS (PARTITION BY cluster_id)
    QUALIFY row_number() OVER (cluster ORDER BY updated_at DESC NULLS LAST, customer_id) = 1"""
