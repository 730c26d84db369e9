WITH clean AS (
    SELECT DISTINCT ON (order_id) *
    FROM ticket_purchases
    WHERE revenue IS NOT NULL
      AND NOT coalesce(tickets_count < 0, FALSE)
      AND coalesce(currency_code IN ('rub', 'kzt'), FALSE)
      AND NOT coalesce(created_dt_msk <> CAST(created_ts_msk AS DATE), FALSE)
      AND NOT coalesce(NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'), FALSE)
),
u AS (
    SELECT user_id, min(device_type_canonical) AS g, count(*) AS orders,
           CASE WHEN count(*) > 1 THEN CAST(epoch_us(max(created_ts_msk)) - epoch_us(min(created_ts_msk)) AS DOUBLE)
                / 1e6 / (count(*) - 1) / 86400 END AS mean_interval_days
    FROM clean GROUP BY 1 HAVING min(device_type_canonical) = max(device_type_canonical)
),
v AS (SELECT g, mean_interval_days AS x FROM u WHERE orders >= 2),
s AS (
    SELECT count(x) FILTER (WHERE g = 'mobile') AS n_a, count(x) FILTER (WHERE g = 'desktop') AS n_b,
           avg(x) FILTER (WHERE g = 'mobile') AS mean_a, avg(x) FILTER (WHERE g = 'desktop') AS mean_b,
           var_samp(x) FILTER (WHERE g = 'mobile') AS var_a, var_samp(x) FILTER (WHERE g = 'desktop') AS var_b
    FROM v
),
w AS (
    SELECT *, var_a / n_a AS va, var_b / n_b AS vb,
           n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0) AS ok
    FROM s
),
r AS (
    SELECT n_a, n_b, mean_a, mean_b,
           CASE WHEN ok THEN (mean_a - mean_b) / sqrt(va + vb) END AS t,
           CASE WHEN ok THEN pow(va + vb, 2) / (pow(va, 2) / (n_a - 1) + pow(vb, 2) / (n_b - 1)) END AS dof
    FROM w
)
SELECT n_a, n_b, mean_a, mean_b, t, dof, p AS p_value, p < 0.05 AS significant
FROM (SELECT *, CASE WHEN t IS NULL OR dof IS NULL THEN NULL ELSE least(greatest(
        (list_sum(list_transform(range(0, 2001), lambda i: (CASE WHEN i = 0 OR i = 2000 THEN 1.0 WHEN i % 2 = 1 THEN 4.0 ELSE 2.0 END)
            * pow(greatest(cos(atan(abs(t) / sqrt(dof)) + i * ((least(pi() / 2, atan(abs(t) / sqrt(dof)) + 12.0 / sqrt(dof)) - atan(abs(t) / sqrt(dof))) / 2000.0)), 0.0), dof - 1)))
         * ((least(pi() / 2, atan(abs(t) / sqrt(dof)) + 12.0 / sqrt(dof)) - atan(abs(t) / sqrt(dof))) / 2000.0))
        / (list_sum(list_transform(range(0, 2001), lambda i: (CASE WHEN i = 0 OR i = 2000 THEN 1.0 WHEN i % 2 = 1 THEN 4.0 ELSE 2.0 END)
            * pow(greatest(cos(i * (least(pi() / 2, 12.0 / sqrt(dof)) / 2000.0)), 0.0), dof - 1)))
         * (least(pi() / 2, 12.0 / sqrt(dof)) / 2000.0)), 0.0), 1.0) END AS p FROM r)
