WITH g AS (
    SELECT r.race_name, count(*) AS players, count(*) FILTER (WHERE p.payer) AS payers
    FROM game_players p LEFT JOIN game_races r ON r.race_id = p.race_id GROUP BY 1
),
s AS (SELECT *, CAST(payers AS DOUBLE) / NULLIF(players, 0) AS payer_share FROM g)
SELECT *, (max(payer_share) OVER () - min(payer_share) OVER ()) * 100 AS spread_pp FROM s
