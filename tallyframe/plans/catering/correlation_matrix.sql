WITH n AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS name_t FROM catering_places),
k AS (SELECT *, lower(name_t) AS name_norm,
             row_number() OVER (PARTITION BY lower(name_t), address ORDER BY place_id) AS rn FROM n),
places AS (
    SELECT place_id, name_t AS name, name_norm, category, address, district, hours,
           coalesce(contains(hours, 'круглосуточно'), FALSE) AS open_24h, rating, middle_avg_bill, chain,
           CAST(CASE WHEN seats <= 500 THEN seats END AS INTEGER) AS seats, lat, lng
    FROM k WHERE rn = 1
)
SELECT 'rating' AS x, 'middle_avg_bill' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(middle_avg_bill AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND middle_avg_bill IS NOT NULL)
UNION ALL
SELECT 'middle_avg_bill' AS x, 'rating' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(middle_avg_bill AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND middle_avg_bill IS NOT NULL)
UNION ALL
SELECT 'rating' AS x, 'seats' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(seats AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(seats AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND seats IS NOT NULL)
UNION ALL
SELECT 'seats' AS x, 'rating' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(seats AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(seats AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND seats IS NOT NULL)
UNION ALL
SELECT 'rating' AS x, 'chain' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND chain IS NOT NULL)
UNION ALL
SELECT 'chain' AS x, 'rating' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(rating AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(rating AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE rating IS NOT NULL AND chain IS NOT NULL)
UNION ALL
SELECT 'middle_avg_bill' AS x, 'seats' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(middle_avg_bill AS DOUBLE), CAST(seats AS DOUBLE)) AS c, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sx, stddev_samp(CAST(seats AS DOUBLE)) AS sy FROM places WHERE middle_avg_bill IS NOT NULL AND seats IS NOT NULL)
UNION ALL
SELECT 'seats' AS x, 'middle_avg_bill' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(middle_avg_bill AS DOUBLE), CAST(seats AS DOUBLE)) AS c, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sx, stddev_samp(CAST(seats AS DOUBLE)) AS sy FROM places WHERE middle_avg_bill IS NOT NULL AND seats IS NOT NULL)
UNION ALL
SELECT 'middle_avg_bill' AS x, 'chain' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(middle_avg_bill AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE middle_avg_bill IS NOT NULL AND chain IS NOT NULL)
UNION ALL
SELECT 'chain' AS x, 'middle_avg_bill' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(middle_avg_bill AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(middle_avg_bill AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE middle_avg_bill IS NOT NULL AND chain IS NOT NULL)
UNION ALL
SELECT 'seats' AS x, 'chain' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(seats AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(seats AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE seats IS NOT NULL AND chain IS NOT NULL)
UNION ALL
SELECT 'chain' AS x, 'seats' AS y, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN least(greatest(c / (sx * sy), -1.0), 1.0) END AS r FROM (SELECT count(*) AS n, covar_samp(CAST(seats AS DOUBLE), CAST(chain AS DOUBLE)) AS c, stddev_samp(CAST(seats AS DOUBLE)) AS sx, stddev_samp(CAST(chain AS DOUBLE)) AS sy FROM places WHERE seats IS NOT NULL AND chain IS NOT NULL)
