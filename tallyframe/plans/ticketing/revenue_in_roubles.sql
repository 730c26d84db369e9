WITH fx AS (
    SELECT DISTINCT currency_code, rate_date, CAST(rate / nominal AS DECIMAL(18,6)) AS fx_rate FROM fx_rates
),
conv AS (
    SELECT s.*,
           CASE WHEN s.currency_code = 'rub' THEN CAST(1 AS DECIMAL(18,6)) ELSE fx.fx_rate END AS rate_used
    FROM ticket_purchases s ASOF LEFT JOIN fx ON s.currency_code = fx.currency_code AND s.created_dt_msk >= fx.rate_date
)
SELECT order_id, currency_code, created_dt_msk, revenue, rate_used,
       CAST(round(revenue * rate_used, 2) AS DECIMAL(18,2)) AS revenue_rub
FROM conv
