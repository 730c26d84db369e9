WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
),
b AS (
    SELECT CASE WHEN middle_avg_bill IS NULL THEN 'unknown' WHEN middle_avg_bill < 500 THEN '<500'
                WHEN middle_avg_bill < 1000 THEN '500-1000' WHEN middle_avg_bill < 2000 THEN '1000-2000'
                WHEN middle_avg_bill < 4000 THEN '2000-4000' ELSE '>=4000' END AS band, rating
    FROM places
),
g AS (SELECT band, count(*) AS places, avg(rating) AS avg_rating FROM b GROUP BY 1)
SELECT band, places, avg_rating, CAST(places AS DOUBLE) / sum(places) OVER () AS share FROM g
