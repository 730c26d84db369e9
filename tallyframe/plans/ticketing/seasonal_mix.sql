WITH clean AS (
    SELECT DISTINCT ON (order_id) *
    FROM ticket_purchases
    WHERE revenue IS NOT NULL
      AND NOT coalesce(tickets_count < 0, FALSE)
      AND coalesce(currency_code IN ('rub', 'kzt'), FALSE)
      AND NOT coalesce(created_dt_msk <> CAST(created_ts_msk AS DATE), FALSE)
      AND NOT coalesce(NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'), FALSE)
),
s AS (
    SELECT c.*, e.event_type_main, CASE WHEN month(c.created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(c.created_dt_msk) IN (3, 4, 5) THEN 'spring'
         WHEN month(c.created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
    FROM clean c LEFT JOIN ticket_events e ON e.event_id = c.event_id
),
g AS (
    SELECT 'event_type_main' AS dimension, season, event_type_main AS value, count(*) AS orders FROM s GROUP BY 2, 3
    UNION ALL
    SELECT 'age_limit', season, CAST(age_limit AS VARCHAR), count(*) FROM s GROUP BY 2, 3
)
SELECT dimension, season, value, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY dimension, season) AS share
FROM g
