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
rqd AS (SELECT CAST(request_ts AS DATE) AS request_date, city, status FROM walk_requests),
we AS (SELECT 'day' AS grain, walk_date AS period, * FROM walks
    UNION ALL SELECT 'week', CAST(date_trunc('week', walk_date) AS DATE), * FROM walks
    UNION ALL SELECT 'month', CAST(date_trunc('month', walk_date) AS DATE), * FROM walks
    UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', walk_date) AS DATE), * FROM walks),
re AS (SELECT 'day' AS grain, request_date AS period, * FROM rqd
    UNION ALL SELECT 'week', CAST(date_trunc('week', request_date) AS DATE), * FROM rqd
    UNION ALL SELECT 'month', CAST(date_trunc('month', request_date) AS DATE), * FROM rqd
    UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', request_date) AS DATE), * FROM rqd),
wa AS (
    SELECT grain, period, city, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(*) AS services,
           count(DISTINCT client_id) AS clients, count(DISTINCT walker_id) AS walkers
    FROM we GROUP BY GROUPING SETS ((grain, period, city), (grain, period))
),
ra AS (
    SELECT grain, period, city, count(*) AS inquiries, count(*) FILTER (WHERE status <> 'inquiry') AS orders,
           count(*) FILTER (WHERE status = 'unclosed') AS unclosed
    FROM re GROUP BY GROUPING SETS ((grain, period, city), (grain, period))
)
SELECT coalesce(wa.grain, ra.grain) AS grain, coalesce(wa.period, ra.period) AS period,
       CASE WHEN wa.grain IS NOT NULL THEN wa.city ELSE ra.city END AS city,
       CAST(coalesce(wa.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(wa.services, 0) AS BIGINT) AS services, CAST(coalesce(wa.clients, 0) AS BIGINT) AS clients,
       CAST(coalesce(wa.walkers, 0) AS BIGINT) AS walkers, CAST(coalesce(ra.inquiries, 0) AS BIGINT) AS inquiries,
       CAST(coalesce(ra.orders, 0) AS BIGINT) AS orders, CAST(coalesce(ra.unclosed, 0) AS BIGINT) AS unclosed
FROM wa FULL OUTER JOIN ra ON wa.grain = ra.grain AND wa.period = ra.period AND wa.city IS NOT DISTINCT FROM ra.city
