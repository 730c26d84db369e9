WITH d AS (SELECT DISTINCT * FROM walk_visits),
t AS (
    SELECT d.*,
           CASE WHEN regexp_full_match(walk_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN CAST(try_strptime(walk_date, '%d.%m.%Y') AS DATE) END AS wd,
           CASE WHEN regexp_full_match(regexp_replace(price, '[\s\x{00A0}\x{202F}]', '', 'g'), '[0-9]+(,[0-9]{1,2})?')
                THEN CAST(replace(regexp_replace(price, '[\s\x{00A0}\x{202F}]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS rev
    FROM d
),
rq AS (SELECT DISTINCT ON (request_id) request_id, city, district, client_id FROM walk_requests),
walks AS (
    SELECT t.request_id, t.wd AS walk_date, t.walker_id, t.duration_min, t.rev AS revenue, t.lat, t.lon,
           rq.city, rq.district, rq.client_id
    FROM t JOIN rq ON rq.request_id = t.request_id
    WHERE t.wd IS NOT NULL AND t.rev IS NOT NULL
),
daily AS (SELECT walk_date AS day, sum(revenue) AS revenue, count(*) AS services FROM walks GROUP BY 1),
g AS (
    SELECT 'day' AS grain, day AS period, revenue, services FROM daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), revenue, services FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), revenue, services FROM daily
    UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', day) AS DATE), revenue, services FROM daily
),
agg AS (SELECT grain, period, sum(revenue) AS revenue, sum(services) AS services FROM g GROUP BY 1, 2),
span AS (SELECT grain, min(period) AS lo, max(period) AS hi FROM agg GROUP BY 1),
cal AS (
    SELECT grain, CAST(unnest(generate_series(lo, hi, CASE grain WHEN 'day' THEN INTERVAL 1 DAY
                                                              WHEN 'week' THEN INTERVAL 7 DAY
                                                              WHEN 'month' THEN INTERVAL 1 MONTH
                                                              ELSE INTERVAL 3 MONTH END)) AS DATE) AS period
    FROM span
),
filled AS (
    SELECT cal.grain, cal.period, CAST(coalesce(agg.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(agg.services, 0) AS BIGINT) AS services
    FROM cal LEFT JOIN agg ON agg.grain = cal.grain AND agg.period = cal.period
)
SELECT grain, period, revenue, services FROM filled
