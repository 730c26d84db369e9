WITH clean AS (
    SELECT DISTINCT ON (order_id) *
    FROM ticket_purchases
    WHERE revenue IS NOT NULL
      AND NOT coalesce(tickets_count < 0, FALSE)
      AND coalesce(currency_code IN ('rub', 'kzt'), FALSE)
      AND NOT coalesce(created_dt_msk <> CAST(created_ts_msk AS DATE), FALSE)
      AND NOT coalesce(NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'), FALSE)
),
agg AS (
    SELECT e.event_type_main, CAST(date_trunc('month', c.created_dt_msk) AS DATE) AS month, count(*) AS orders
    FROM clean c LEFT JOIN ticket_events e ON e.event_id = c.event_id GROUP BY 1, 2
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM agg),
types AS (SELECT DISTINCT event_type_main FROM agg),
grid AS (
    SELECT t.event_type_main, m.month, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders
    FROM types t CROSS JOIN months m
    LEFT JOIN agg a ON a.event_type_main IS NOT DISTINCT FROM t.event_type_main AND a.month = m.month
)
SELECT event_type_main, month, orders,
       CAST(orders - lag(orders) OVER w AS DOUBLE) / NULLIF(lag(orders) OVER w, 0) AS growth
FROM grid
WINDOW w AS (PARTITION BY event_type_main ORDER BY month)
