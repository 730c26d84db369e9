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
geo AS (
    SELECT e.event_id, e.event_name_code, e.event_type_main, e.city_id, c.city_name, c.region_id, r.region_name
    FROM ticket_events e
    LEFT JOIN ticket_cities c ON c.city_id = e.city_id
    LEFT JOIN ticket_regions r ON r.region_id = c.region_id
)
SELECT c.order_id, c.user_id, c.created_dt_msk, c.created_ts_msk, c.event_id, c.currency_code, c.device_type_canonical,
       c.age_limit, c.service_name, c.tickets_count, c.revenue,
       CAST(round(c.revenue * c.rate_used, 2) AS DECIMAL(18,2)) AS revenue_rub,
       g.event_type_main, g.city_name, g.region_name,
       CAST(month(c.created_dt_msk) AS INTEGER) AS month,
       CAST(isodow(c.created_dt_msk) AS INTEGER) AS weekday,
       isodow(c.created_dt_msk) >= 6 AS is_weekend,
       CASE WHEN month(c.created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(c.created_dt_msk) IN (3, 4, 5) THEN 'spring'
         WHEN month(c.created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CAST(c.revenue AS DOUBLE) / NULLIF(c.tickets_count, 0) AS revenue_per_ticket
FROM conv c LEFT JOIN geo g ON g.event_id = c.event_id
