WITH g AS (
    SELECT channel, count(*) AS inquiries, count(*) FILTER (WHERE status <> 'inquiry') AS orders,
           count(*) FILTER (WHERE status = 'completed') AS completed
    FROM walk_requests GROUP BY 1
)
SELECT channel, inquiries, orders, completed, CAST(orders AS DOUBLE) / NULLIF(inquiries, 0) AS order_rate,
       CAST(completed AS DOUBLE) / NULLIF(orders, 0) AS completion_rate,
       CAST(completed AS DOUBLE) / NULLIF(inquiries, 0) AS overall_rate
FROM g
