WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
),
cd AS (SELECT category, district, quantile_cont(CAST(seats AS DOUBLE), 0.5) AS m FROM places WHERE seats IS NOT NULL GROUP BY 1, 2),
c AS (SELECT category, quantile_cont(CAST(seats AS DOUBLE), 0.5) AS m FROM places WHERE seats IS NOT NULL GROUP BY 1)
SELECT p.place_id, p.category, p.district, p.seats,
       coalesce(p.seats, CAST(round(CAST(coalesce(cd.m, c.m) AS DECIMAL(38,6)), 0) AS INTEGER)) AS seats_filled,
       p.seats IS NULL AND coalesce(cd.m, c.m) IS NOT NULL AS was_filled
FROM places p
LEFT JOIN cd ON cd.category = p.category AND cd.district = p.district
LEFT JOIN c ON c.category = p.category
