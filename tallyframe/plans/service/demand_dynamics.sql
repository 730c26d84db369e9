WITH daily AS (SELECT CAST(request_ts AS DATE) AS day, count(*) AS inquiries, count(*) FILTER (WHERE status <> 'inquiry') AS orders, count(*) FILTER (WHERE status = 'unclosed') AS unclosed FROM walk_requests GROUP BY 1),
g AS (
    SELECT 'day' AS grain, day AS period, inquiries, orders, unclosed FROM daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), inquiries, orders, unclosed FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), inquiries, orders, unclosed FROM daily
    UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', day) AS DATE), inquiries, orders, unclosed FROM daily
),
agg AS (SELECT grain, period, sum(inquiries) AS inquiries, sum(orders) AS orders, sum(unclosed) AS unclosed FROM g GROUP BY 1, 2),
span AS (SELECT grain, min(period) AS lo, max(period) AS hi FROM agg GROUP BY 1),
cal AS (
    SELECT grain, CAST(unnest(generate_series(lo, hi, CASE grain WHEN 'day' THEN INTERVAL 1 DAY
                                                              WHEN 'week' THEN INTERVAL 7 DAY
                                                              WHEN 'month' THEN INTERVAL 1 MONTH
                                                              ELSE INTERVAL 3 MONTH END)) AS DATE) AS period
    FROM span
),
filled AS (
    SELECT cal.grain, cal.period, CAST(coalesce(agg.inquiries, 0) AS BIGINT) AS inquiries, CAST(coalesce(agg.orders, 0) AS BIGINT) AS orders, CAST(coalesce(agg.unclosed, 0) AS BIGINT) AS unclosed
    FROM cal LEFT JOIN agg ON agg.grain = cal.grain AND agg.period = cal.period
)
SELECT grain, period, inquiries, orders, unclosed, CAST(unclosed AS DOUBLE) / NULLIF(orders, 0) AS unclosed_share FROM filled
