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
geo AS (
    SELECT e.event_id, e.event_name_code, e.event_type_main, e.city_id, c.city_name, c.region_id, r.region_name
    FROM ticket_events e
    LEFT JOIN ticket_cities c ON c.city_id = e.city_id
    LEFT JOIN ticket_regions r ON r.region_id = c.region_id
),
tot AS (SELECT count(*) AS n, sum(revenue_rub) AS rev FROM rub)
SELECT g.region_name, count(DISTINCT r.event_id) AS events, count(*) AS orders, count(DISTINCT r.user_id) AS users,
       CAST(sum(r.revenue_rub) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS DOUBLE) / NULLIF(max(tot.n), 0) AS orders_share,
       CAST(sum(r.revenue_rub) AS DOUBLE) / NULLIF(CAST(max(tot.rev) AS DOUBLE), 0) AS revenue_share
FROM rub r LEFT JOIN geo g ON g.event_id = r.event_id CROSS JOIN tot
GROUP BY 1
