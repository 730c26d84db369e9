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
s AS (
    SELECT r.*, e.event_type_main, CASE WHEN month(r.created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(r.created_dt_msk) IN (3, 4, 5) THEN 'spring'
         WHEN month(r.created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
    FROM rub r LEFT JOIN ticket_events e ON e.event_id = r.event_id
),
g AS (
    SELECT event_type_main,
           CAST(sum(revenue_rub) FILTER (WHERE season = 'summer') AS DOUBLE)
             / NULLIF(count(revenue_rub) FILTER (WHERE season = 'summer'), 0) AS avg_check_base,
           CAST(sum(revenue_rub) FILTER (WHERE season = 'autumn') AS DOUBLE)
             / NULLIF(count(revenue_rub) FILTER (WHERE season = 'autumn'), 0) AS avg_check_other,
           CAST(sum(revenue_rub) FILTER (WHERE season = 'summer') AS DOUBLE)
             / NULLIF(sum(tickets_count) FILTER (WHERE season = 'summer'), 0) AS ticket_revenue_base,
           CAST(sum(revenue_rub) FILTER (WHERE season = 'autumn') AS DOUBLE)
             / NULLIF(sum(tickets_count) FILTER (WHERE season = 'autumn'), 0) AS ticket_revenue_other
    FROM s WHERE season IN ('summer', 'autumn') GROUP BY 1
)
SELECT event_type_main, avg_check_base, avg_check_other,
       avg_check_other / NULLIF(avg_check_base, 0) - 1 AS check_change,
       ticket_revenue_base, ticket_revenue_other,
       ticket_revenue_other / NULLIF(ticket_revenue_base, 0) - 1 AS ticket_revenue_change
FROM g
