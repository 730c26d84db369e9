WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT category, rating, lat, lng FROM k
    WHERE rn = 1 AND NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
cells AS (SELECT DISTINCT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lng / 0.01) AS BIGINT) AS cell_lon FROM places),
categories AS (SELECT category, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM places) AS share FROM places GROUP BY 1),
near AS (
    SELECT cell_lat, cell_lon, category, rating FROM cells JOIN places
      ON 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - (cell_lat + 0.5) * 0.01) / 2), 2)
         + cos(radians(lat)) * cos(radians((cell_lat + 0.5) * 0.01)) * pow(sin(radians(lng - (cell_lon + 0.5) * 0.01) / 2), 2)))) <= 1000
),
trade AS (SELECT cell_lat, cell_lon, count(*) AS places_near FROM near GROUP BY ALL),
rivals AS (SELECT cell_lat, cell_lon, category, count(*) AS rivals, avg(rating) AS rivals_rating FROM near GROUP BY ALL)
SELECT c.cell_lat, c.cell_lon, k.category, coalesce(places_near, 0) AS places_near, coalesce(rivals, 0) AS rivals,
       coalesce(places_near, 0) * k.share AS expected, coalesce(rivals, 0) / nullif(coalesce(places_near, 0) * k.share, 0) AS saturation, rivals_rating
FROM cells c CROSS JOIN categories k
LEFT JOIN trade t ON t.cell_lat = c.cell_lat AND t.cell_lon = c.cell_lon
LEFT JOIN rivals r ON r.cell_lat = c.cell_lat AND r.cell_lon = c.cell_lon AND r.category IS NOT DISTINCT FROM k.category
