WITH RECURSIVE d AS (SELECT DISTINCT * FROM walk_visits),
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
w AS (SELECT *, CAST(floor(lat / 0.002) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.002) AS BIGINT) AS cell_lon
      FROM walks WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
c AS (SELECT city, cell_lat, cell_lon, count(*) AS n FROM w GROUP BY ALL),
dens AS (
    SELECT a.city, a.cell_lat, a.cell_lon, sum(b.n) AS density
    FROM c a JOIN c b ON a.city = b.city AND abs(a.cell_lat - b.cell_lat) <= 2 AND abs(a.cell_lon - b.cell_lon) <= 2 GROUP BY ALL
),
hot AS (SELECT * FROM dens QUALIFY density >= 2 * avg(density) OVER (PARTITION BY city)),
reach AS (
    SELECT city, cell_lat, cell_lon, cell_lat AS to_lat, cell_lon AS to_lon FROM hot
    UNION
    SELECT r.city, r.cell_lat, r.cell_lon, h.cell_lat, h.cell_lon FROM reach r
    JOIN hot h ON h.city = r.city AND abs(h.cell_lat - r.to_lat) <= 1 AND abs(h.cell_lon - r.to_lon) <= 1
),
spot AS (SELECT city, cell_lat, cell_lon, min((to_lat, to_lon)) AS spot FROM reach GROUP BY ALL),
peaks AS (
    SELECT s.city, s.spot, s.cell_lat, s.cell_lon, h.density, count(*) OVER (PARTITION BY s.city, s.spot) AS cells
    FROM spot s JOIN hot h USING (city, cell_lat, cell_lon)
    QUALIFY row_number() OVER (PARTITION BY s.city, s.spot ORDER BY h.density DESC, s.cell_lat, s.cell_lon) = 1
),
sums AS (
    SELECT s.city, s.spot, count(*) AS walks, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT client_id) AS clients
    FROM spot s JOIN w USING (city, cell_lat, cell_lon) GROUP BY ALL
)
SELECT city, cell_lat, cell_lon, CAST(density AS BIGINT) AS peak_density, cells, walks, revenue, clients FROM peaks JOIN sums USING (city, spot)
