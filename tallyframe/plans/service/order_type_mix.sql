WITH g AS (SELECT order_type, count(*) AS orders FROM walk_requests WHERE status <> 'inquiry' GROUP BY 1)
SELECT order_type, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share FROM g
