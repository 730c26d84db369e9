WITH clean AS (
    SELECT DISTINCT ON (order_id) *
    FROM ticket_purchases
    WHERE revenue IS NOT NULL
      AND NOT coalesce(tickets_count < 0, FALSE)
      AND coalesce(currency_code IN ('rub', 'kzt'), FALSE)
      AND NOT coalesce(created_dt_msk <> CAST(created_ts_msk AS DATE), FALSE)
      AND NOT coalesce(NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'), FALSE)
),
fx AS (
    SELECT DISTINCT currency_code, rate_date, CAST(rate / nominal AS DECIMAL(18,6)) AS fx_rate FROM fx_rates
),
conv AS (
    SELECT s.*,
           CASE WHEN s.currency_code = 'rub' THEN CAST(1 AS DECIMAL(18,6)) ELSE fx.fx_rate END AS rate_used
    FROM clean s ASOF LEFT JOIN fx ON s.currency_code = fx.currency_code AND s.created_dt_msk >= fx.rate_date
),
rub AS (
    SELECT *, CAST(round(revenue * rate_used, 2) AS DECIMAL(18,2)) AS revenue_rub FROM conv WHERE rate_used IS NOT NULL
),
agg AS (SELECT CAST(date_trunc('week', created_dt_msk) AS DATE) AS period, count(*) AS orders, sum(revenue_rub) AS revenue
        FROM rub GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM agg),
filled AS (
    SELECT cal.period, coalesce(agg.orders, 0) AS orders, coalesce(agg.revenue, 0) AS revenue
    FROM cal LEFT JOIN agg ON agg.period = cal.period
),
m AS (
    SELECT period, orders, CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS avg_order_value,
           lag(orders) OVER (ORDER BY period) AS prev_orders
    FROM filled
),
c AS (
    SELECT period, orders, avg_order_value,
           CAST(orders - prev_orders AS DOUBLE) / NULLIF(prev_orders, 0) AS orders_change,
           lag(avg_order_value) OVER (ORDER BY period) AS prev_avg_order_value
    FROM m
)
SELECT period, CAST(orders AS BIGINT) AS orders, avg_order_value, orders_change, prev_avg_order_value FROM c
WHERE orders_change > 0 AND prev_avg_order_value IS NOT NULL AND avg_order_value < prev_avg_order_value
ORDER BY period
