WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
),
v AS (SELECT rating AS x FROM places WHERE rating IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
    FROM v CROSS JOIN b
),
c AS (SELECT bin, count(*) AS places FROM binned GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS bin_start, lo + g.bin * ((hi - lo) / 20.0) AS bin_end,
       CAST(coalesce(c.places, 0) AS BIGINT) AS places, CAST(coalesce(c.places, 0) AS DOUBLE) / n AS share
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
ORDER BY 1
