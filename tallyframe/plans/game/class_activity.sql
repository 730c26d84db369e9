WITH paid AS (SELECT * FROM game_purchases WHERE amount > 0),
pu AS (SELECT user_id, count(*) AS n, sum(amount) AS s FROM paid GROUP BY 1),
j AS (
    SELECT p.class_id, p.payer, pu.n, pu.s
    FROM game_players p LEFT JOIN pu ON pu.user_id = p.user_id
)
SELECT class_id, count(*) AS players, count(*) FILTER (WHERE n > 0) AS buyers,
       CAST(count(*) FILTER (WHERE n > 0) AS DOUBLE) / NULLIF(count(*), 0) AS buyer_share,
       CAST(count(*) FILTER (WHERE n > 0 AND payer) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE n > 0), 0) AS payer_share_buyers,
       CAST(sum(n) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE n > 0), 0) AS purchases_per_buyer,
       sum(s) / NULLIF(sum(n), 0) AS avg_purchase,
       sum(s) / NULLIF(count(*) FILTER (WHERE n > 0), 0) AS spend_per_buyer
FROM j GROUP BY 1
