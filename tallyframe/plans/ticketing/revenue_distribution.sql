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
v AS (
    SELECT device_type_canonical, CAST(revenue_rub AS DOUBLE) AS x,
           avg(CAST(revenue_rub AS DOUBLE)) OVER (PARTITION BY device_type_canonical) AS mu
    FROM rub WHERE revenue_rub IS NOT NULL
),
m AS (
    SELECT device_type_canonical, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
    FROM v GROUP BY 1
),
s AS (
    SELECT *, CASE WHEN n >= 2 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
              CASE WHEN n >= 2 AND m2 > 0 THEN m4 / pow(m2, 2) - 3 END AS kurtosis
    FROM m
)
SELECT device_type_canonical, n, mean, stddev, q1, median, q3, skewness, kurtosis,
       n / 6.0 * (pow(skewness, 2) + pow(kurtosis, 2) / 4) AS jb,
       exp(-(n / 6.0 * (pow(skewness, 2) + pow(kurtosis, 2) / 4)) / 2) AS p_value
FROM s
