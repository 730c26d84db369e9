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
v AS (SELECT CAST(revenue_rub AS DOUBLE) AS x FROM rub WHERE revenue_rub IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin
    FROM v CROSS JOIN b
),
c AS (SELECT bin, count(*) AS orders FROM binned GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS bin_start, lo + g.bin * ((hi - lo) / 50.0) AS bin_end,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders, CAST(coalesce(c.orders, 0) AS DOUBLE) / n AS share
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
ORDER BY 1
