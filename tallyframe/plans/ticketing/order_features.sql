SELECT order_id, created_dt_msk,
       CAST(month(created_dt_msk) AS INTEGER) AS month,
       CAST(isodow(created_dt_msk) AS INTEGER) AS weekday,
       isodow(created_dt_msk) >= 6 AS is_weekend,
       CASE WHEN month(created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(created_dt_msk) IN (3, 4, 5) THEN 'spring'
         WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CAST(revenue AS DOUBLE) / NULLIF(tickets_count, 0) AS revenue_per_ticket
FROM ticket_purchases
