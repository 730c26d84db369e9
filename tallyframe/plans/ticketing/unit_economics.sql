SELECT currency_code,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / NULLIF(count(revenue), 0) AS avg_revenue_per_order,
       count(order_id) AS total_orders,
       count(DISTINCT user_id) AS total_users,
       CAST(count(order_id) // NULLIF(count(DISTINCT user_id), 0) AS BIGINT) AS avg_user_orders,
       CAST(count(order_id) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS avg_user_orders_exact
FROM ticket_purchases GROUP BY 1
ORDER BY total_revenue DESC NULLS FIRST
