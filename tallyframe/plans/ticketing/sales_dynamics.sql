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
d AS (SELECT created_dt_msk AS day, count(*) AS orders, sum(revenue_rub) AS revenue FROM rub GROUP BY 1),
g AS (
    SELECT 'day' AS grain, day AS period, orders, revenue FROM d
    UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), orders, revenue FROM d
    UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), orders, revenue FROM d
),
agg AS (SELECT grain, period, sum(orders) AS orders, sum(revenue) AS revenue FROM g GROUP BY 1, 2),
span AS (SELECT grain, min(period) AS lo, max(period) AS hi FROM agg GROUP BY 1),
cal AS (
    SELECT grain, CAST(unnest(generate_series(lo, hi, CASE grain WHEN 'day' THEN INTERVAL 1 DAY
                                                              WHEN 'week' THEN INTERVAL 7 DAY
                                                              ELSE INTERVAL 1 MONTH END)) AS DATE) AS period
    FROM span
),
filled AS (
    SELECT cal.grain, cal.period, CAST(coalesce(agg.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(agg.revenue, 0) AS DECIMAL(28,2)) AS revenue
    FROM cal LEFT JOIN agg ON agg.grain = cal.grain AND agg.period = cal.period
)
SELECT grain, period, orders, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS avg_order_value,
       CAST(orders - lag(orders) OVER w AS DOUBLE) / NULLIF(lag(orders) OVER w, 0) AS orders_change,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) / NULLIF(CAST(lag(revenue) OVER w AS DOUBLE), 0) AS revenue_change
FROM filled
WINDOW w AS (PARTITION BY grain ORDER BY period)
