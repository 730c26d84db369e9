SELECT CAST(date_trunc('week', created_dt_msk) AS DATE) AS week,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
       count(order_id) AS total_orders,
       count(DISTINCT user_id) AS total_users,
       CAST(sum(revenue) AS DOUBLE) / NULLIF(count(order_id), 0) AS revenue_per_order
FROM ticket_purchases WHERE currency_code = 'rub'
GROUP BY 1 ORDER BY 1
