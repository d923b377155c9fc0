"""Reference SQL for the order mart."""

CUSTOMERS_WITH_ORDERS = """
    WITH ordering AS (
        SELECT o_custkey AS c_custkey, count(*) AS order_count,
               min(o_orderdate)::DATE AS first_order_date, max(o_orderdate)::DATE AS last_order_date
        FROM orders GROUP BY 1),
    spending AS (
        SELECT o_custkey AS c_custkey, count(*) AS line_count,
               sum(l_extendedprice * (1 - l_discount)) AS net_revenue
        FROM (SELECT DISTINCT * FROM lineitem) JOIN orders ON o_orderkey = l_orderkey
        WHERE isfinite(l_extendedprice) AND isfinite(l_discount) GROUP BY 1)
    SELECT c_custkey,
           (SELECT min(n_name) FROM nation WHERE n_nationkey = c_nationkey) AS nation_name,
           coalesce(order_count, 0) AS order_count, first_order_date, last_order_date,
           (DATE '2002-01-01' - last_order_date)::INT AS days_since_order,
           coalesce(line_count, 0) AS line_count, coalesce(net_revenue, 0) AS net_revenue
    FROM customer LEFT JOIN ordering USING (c_custkey) LEFT JOIN spending USING (c_custkey)"""
