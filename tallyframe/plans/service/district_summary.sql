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
w AS (SELECT city, district, count(*) AS walks, count(DISTINCT walker_id) AS walkers FROM walks GROUP BY 1, 2),
o AS (
    SELECT city, district, count(*) FILTER (WHERE status <> 'inquiry') AS orders,
           count(*) FILTER (WHERE status = 'unclosed') AS unclosed
    FROM walk_requests GROUP BY 1, 2
),
summary AS (
    SELECT coalesce(w.city, o.city) AS city, coalesce(w.district, o.district) AS district,
           CAST(coalesce(w.walks, 0) AS BIGINT) AS walks, CAST(coalesce(w.walkers, 0) AS BIGINT) AS walkers,
           CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.unclosed, 0) AS BIGINT) AS unclosed
    FROM w FULL OUTER JOIN o ON w.city IS NOT DISTINCT FROM o.city AND w.district IS NOT DISTINCT FROM o.district
)
SELECT * FROM summary
