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
p AS (
    SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders,
           CAST(sum(revenue_rub) AS DECIMAL(28,2)) AS revenue
    FROM rub GROUP BY 1
),
s AS (
    SELECT service_name, events, orders, revenue,
           CAST(events AS DOUBLE) / NULLIF((SELECT count(DISTINCT event_id) FROM rub), 0) AS event_share,
           CAST(orders AS DOUBLE) / NULLIF(sum(orders) OVER (), 0) AS order_share,
           CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share
    FROM p
)
SELECT *, revenue_share / NULLIF(event_share, 0) AS efficiency,
       revenue_share / NULLIF(event_share, 0) < 0.5 AS flagged
FROM s
