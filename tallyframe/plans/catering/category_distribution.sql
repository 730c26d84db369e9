WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
),
g AS (SELECT category, count(*) AS places FROM places GROUP BY 1)
SELECT category, places, CAST(places AS DOUBLE) / sum(places) OVER () AS share FROM g
