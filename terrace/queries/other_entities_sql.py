"""Reference SQL for the event, line item and order queries."""

LATEST_EVENTS = """
    FROM (SELECT user_id, event_id, ts, upper(trim(event_type, ' ')) AS event_type, value,
                 trim(props, ' ') AS props
          FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC, value DESC NULLS LAST,
                 props DESC NULLS LAST) = 1"""

MERGED_LINE_ITEMS = """
    WITH sides AS MATERIALIZED (
        SELECT *, coalesce(l_returnflag = 'R', false) AS returned
        FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY l_orderkey, l_linenumber, returned
            ORDER BY l_shipdate DESC NULLS LAST, l_extendedprice DESC NULLS LAST,
                     l_quantity DESC NULLS LAST) = 1),
    decided AS (
        SELECT l_orderkey, l_linenumber, s, t,
               CASE WHEN t.returned IS NULL THEN 'INSERT'
                    WHEN s.l_shipdate > t.l_shipdate THEN 'UPDATE' ELSE 'KEEP' END AS action
        FROM (FROM sides WHERE NOT returned) t FULL JOIN (FROM sides WHERE returned) s
        USING (l_orderkey, l_linenumber))
    SELECT l_orderkey, l_linenumber, line.l_shipdate, line.l_extendedprice, line.l_quantity, action
    FROM (SELECT *, if(action = 'KEEP', t, s) AS line FROM decided)"""

ORDER_RULE_RESULTS = """
    SELECT rule_name, (SELECT count(*) FROM orders) AS total_records, violations,
           if(violations = 0, 'PASSED', 'FAILED') AS rule_status
    FROM (
        SELECT 'custkey_not_null' AS rule_name, count(*) AS violations
        FROM orders WHERE o_custkey IS NULL
        UNION ALL SELECT 'priority_not_blank', count(*)
        FROM orders WHERE coalesce(trim(o_orderpriority, ' '), '') = ''
        UNION ALL SELECT 'custkey_date_unique', count(*)
        FROM (SELECT 1 FROM orders GROUP BY o_custkey, o_orderdate HAVING count(*) > 1)
        UNION ALL SELECT 'status_in_domain', count(*)
        FROM orders WHERE upper(trim(o_orderstatus, ' ')) NOT IN ('F', 'O', 'P')
        UNION ALL SELECT 'date_not_null', count(*) FROM orders WHERE o_orderdate IS NULL)"""
