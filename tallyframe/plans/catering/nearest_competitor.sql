WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT *, coalesce(NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, FALSE) AS valid
    FROM k WHERE rn = 1
),
pairs AS (
    SELECT a.place_id, b.place_id AS competitor_id, a.rating - b.rating AS rating_gap,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_m
    FROM places a JOIN places b ON a.category = b.category AND a.place_id <> b.place_id AND a.valid AND b.valid
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, competitor_id) = 1)
SELECT p.place_id, category, district, competitor_id, distance_m, rating_gap FROM places p LEFT JOIN nearest USING (place_id)
