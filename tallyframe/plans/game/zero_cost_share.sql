SELECT count(*) AS purchases, count(*) FILTER (WHERE amount = 0) AS zero_cost,
       CAST(count(*) FILTER (WHERE amount = 0) AS DOUBLE) / NULLIF(count(*), 0) AS zero_share
FROM game_purchases
