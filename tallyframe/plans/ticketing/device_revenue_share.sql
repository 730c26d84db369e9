WITH g AS (
    SELECT device_type_canonical, sum(revenue) AS total_revenue, count(order_id) AS total_orders,
           CAST(sum(revenue) AS DOUBLE) / NULLIF(count(revenue), 0) AS avg_revenue_per_order
    FROM ticket_purchases WHERE currency_code = 'rub' GROUP BY 1
)
SELECT device_type_canonical, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, total_orders, avg_revenue_per_order,
       CAST(round(CAST(total_revenue / NULLIF(sum(total_revenue) OVER (), 0) AS DECIMAL(38,12)), 3) AS DOUBLE) AS revenue_share
FROM g ORDER BY revenue_share DESC NULLS FIRST
