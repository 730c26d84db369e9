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
)
SELECT city, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT client_id) AS clients,
       count(DISTINCT request_id) AS orders_served,
       CAST(sum(revenue) AS DOUBLE) / NULLIF(count(DISTINCT request_id), 0) AS avg_check,
       count(DISTINCT walker_id) AS walkers, count(*) AS services
FROM walks GROUP BY ROLLUP (city)
