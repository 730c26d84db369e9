WITH clean AS (
    SELECT DISTINCT ON (order_id) *
    FROM ticket_purchases
    WHERE revenue IS NOT NULL
      AND NOT coalesce(tickets_count < 0, FALSE)
      AND coalesce(currency_code IN ('rub', 'kzt'), FALSE)
      AND NOT coalesce(created_dt_msk <> CAST(created_ts_msk AS DATE), FALSE)
      AND NOT coalesce(NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'), FALSE)
),
geo AS (
    SELECT e.event_id, e.event_name_code, e.event_type_main, e.city_id, c.city_name, c.region_id, r.region_name
    FROM ticket_events e
    LEFT JOIN ticket_cities c ON c.city_id = e.city_id
    LEFT JOIN ticket_regions r ON r.region_id = c.region_id
),
g AS (
    SELECT geo.region_name,
           count(*) FILTER (WHERE c.created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-08-31') AS orders_base,
           count(*) FILTER (WHERE c.created_dt_msk BETWEEN DATE '2024-09-01' AND DATE '2024-10-31') AS orders_other
    FROM clean c LEFT JOIN geo ON geo.event_id = c.event_id GROUP BY 1
),
r AS (
    SELECT region_name, orders_base, orders_other,
           CAST(orders_other AS DOUBLE) / NULLIF(orders_base, 0) - 1 AS growth
    FROM g WHERE orders_base + orders_other > 0
)
SELECT *, CAST(rank() OVER (ORDER BY growth DESC NULLS LAST) AS INTEGER) AS growth_rank FROM r
