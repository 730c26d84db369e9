SELECT count(*) AS players, count(*) FILTER (WHERE payer) AS payers,
       CAST(count(*) FILTER (WHERE payer) AS DOUBLE) / NULLIF(count(*), 0) AS payer_share
FROM game_players
