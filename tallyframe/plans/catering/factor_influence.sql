WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
)
SELECT 'rating' AS target, 'category' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(category AS VARCHAR) FROM places WHERE rating IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(category AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(rating AS DOUBLE)) AS mg FROM places WHERE rating IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(rating AS DOUBLE)) AS m, var_pop(CAST(rating AS DOUBLE)) * count(*) AS sst FROM places WHERE rating IS NOT NULL) t
GROUP BY t.n, t.sst
UNION ALL
SELECT 'rating' AS target, 'district' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(district AS VARCHAR) FROM places WHERE rating IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(district AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(rating AS DOUBLE)) AS mg FROM places WHERE rating IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(rating AS DOUBLE)) AS m, var_pop(CAST(rating AS DOUBLE)) * count(*) AS sst FROM places WHERE rating IS NOT NULL) t
GROUP BY t.n, t.sst
UNION ALL
SELECT 'rating' AS target, 'chain' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(chain AS VARCHAR) FROM places WHERE rating IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(chain AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(rating AS DOUBLE)) AS mg FROM places WHERE rating IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(rating AS DOUBLE)) AS m, var_pop(CAST(rating AS DOUBLE)) * count(*) AS sst FROM places WHERE rating IS NOT NULL) t
GROUP BY t.n, t.sst
UNION ALL
SELECT 'middle_avg_bill' AS target, 'category' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(category AS VARCHAR) FROM places WHERE middle_avg_bill IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(category AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(middle_avg_bill AS DOUBLE)) AS mg FROM places WHERE middle_avg_bill IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(middle_avg_bill AS DOUBLE)) AS m, var_pop(CAST(middle_avg_bill AS DOUBLE)) * count(*) AS sst FROM places WHERE middle_avg_bill IS NOT NULL) t
GROUP BY t.n, t.sst
UNION ALL
SELECT 'middle_avg_bill' AS target, 'district' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(district AS VARCHAR) FROM places WHERE middle_avg_bill IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(district AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(middle_avg_bill AS DOUBLE)) AS mg FROM places WHERE middle_avg_bill IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(middle_avg_bill AS DOUBLE)) AS m, var_pop(CAST(middle_avg_bill AS DOUBLE)) * count(*) AS sst FROM places WHERE middle_avg_bill IS NOT NULL) t
GROUP BY t.n, t.sst
UNION ALL
SELECT 'middle_avg_bill' AS target, 'chain' AS factor, t.n, (SELECT count(*) FROM (SELECT DISTINCT CAST(chain AS VARCHAR) FROM places WHERE middle_avg_bill IS NOT NULL)) AS groups,
       CASE WHEN t.sst > 0 THEN least(sum(g.ng * pow(g.mg - t.m, 2)) / t.sst, 1.0) END AS eta_squared
FROM (SELECT CAST(chain AS VARCHAR) AS lvl, count(*) AS ng, avg(CAST(middle_avg_bill AS DOUBLE)) AS mg FROM places WHERE middle_avg_bill IS NOT NULL GROUP BY 1) g
CROSS JOIN (SELECT count(*) AS n, avg(CAST(middle_avg_bill AS DOUBLE)) AS m, var_pop(CAST(middle_avg_bill AS DOUBLE)) * count(*) AS sst FROM places WHERE middle_avg_bill IS NOT NULL) t
GROUP BY t.n, t.sst
