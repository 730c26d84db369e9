WITH l AS (
    SELECT 'class_id' AS dimension, CAST(class_id AS VARCHAR) AS value, payer FROM game_players
    UNION ALL
    SELECT 'country_code', country_code, payer FROM game_players
),
g AS (SELECT dimension, value, count(*) AS players, count(*) FILTER (WHERE payer) AS payers FROM l GROUP BY 1, 2),
s AS (SELECT *, CAST(payers AS DOUBLE) / NULLIF(players, 0) AS payer_share FROM g)
SELECT *, (max(payer_share) OVER (PARTITION BY dimension) - min(payer_share) OVER (PARTITION BY dimension)) * 100 AS spread_pp
FROM s
