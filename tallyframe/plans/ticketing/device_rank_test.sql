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
u AS (
    SELECT user_id, min(device_type_canonical) AS g, count(*) AS orders,
           CASE WHEN count(*) > 1 THEN CAST(epoch_us(max(created_ts_msk)) - epoch_us(min(created_ts_msk)) AS DOUBLE) / (count(*) - 1) / 86400e6 END AS days
    FROM clean GROUP BY 1 HAVING min(device_type_canonical) = max(device_type_canonical)
),
v AS (
    SELECT 'revenue' AS measure, device_type_canonical AS g, CAST(revenue_rub AS DOUBLE) AS x FROM rub
    UNION ALL SELECT 'orders', g, orders FROM u UNION ALL SELECT 'interval_days', g, days FROM u WHERE days IS NOT NULL
),
c AS (
    SELECT measure, x, count(*) FILTER (WHERE g = 'mobile') AS a, count(*) FILTER (WHERE g = 'desktop') AS b
    FROM v WHERE g IN ('mobile', 'desktop') AND x IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY measure ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
s AS (
    SELECT m.measure, CAST(coalesce(sum(a), 0) AS BIGINT) AS n_a, CAST(coalesce(sum(b), 0) AS BIGINT) AS n_b,
           sum(CAST(a AS DOUBLE) * (below + b / 2.0)) AS u, sum(pow(a + b, 3) - (a + b)) AS ties
    FROM (VALUES ('revenue'), ('orders'), ('interval_days')) m(measure) LEFT JOIN r ON r.measure = m.measure GROUP BY 1
),
t AS (
    SELECT *, CAST(n_a AS DOUBLE) * n_b AS pairs,
           sqrt(CAST(n_a AS DOUBLE) * n_b / 12 * (n_a + n_b + 1 - ties / nullif((n_a + n_b) * (n_a + n_b - 1.0), 0))) AS spread
    FROM s
)
SELECT measure, n_a, n_b, CASE WHEN pairs > 0 THEN u END AS u, u / nullif(pairs, 0) AS superiority,
       CASE WHEN pairs > 0 AND spread > 0 THEN (u - pairs / 2) / spread END AS z
FROM t
