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
seen AS (SELECT DISTINCT city, district, walk_date, walker_id FROM walks WHERE walker_id IS NOT NULL),
orders AS (SELECT request_id, city, district, CAST(request_ts AS DATE) AS order_date FROM walk_requests WHERE status = 'unclosed'),
wanted AS (SELECT DISTINCT city, district, order_date FROM orders),
near AS (
    SELECT DISTINCT o.city, o.district, o.order_date, w.walker_id FROM wanted o JOIN seen w
      ON w.city = o.city AND w.district = o.district AND w.walk_date BETWEEN o.order_date - 28 AND o.order_date - 1
),
figures AS (
    SELECT city, district, order_date, count(*) AS local_walkers,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.walker_id = near.walker_id AND s.walk_date = near.order_date)) AS free_walkers
    FROM near GROUP BY ALL
)
SELECT request_id, city, district, order_date, coalesce(local_walkers, 0) AS local_walkers, coalesce(free_walkers, 0) AS free_walkers,
       CASE WHEN coalesce(local_walkers, 0) = 0 THEN 'no_walkers' WHEN free_walkers = 0 THEN 'all_busy' ELSE 'not_assigned' END AS reason
FROM orders LEFT JOIN figures USING (city, district, order_date)
