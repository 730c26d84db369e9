WITH paid AS (SELECT * FROM game_purchases WHERE amount > 0),
per AS (SELECT item_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM paid GROUP BY 1),
s AS (
    SELECT i.item_id, i.item_name, CAST(coalesce(per.purchases, 0) AS BIGINT) AS purchases,
           CAST(coalesce(per.buyers, 0) AS BIGINT) AS buyers
    FROM game_items i LEFT JOIN per ON per.item_id = i.item_id
)
SELECT item_id, item_name, purchases,
       CAST(purchases AS DOUBLE) / NULLIF((SELECT count(*) FROM paid), 0) AS purchase_share,
       buyers, CAST(buyers AS DOUBLE) / NULLIF((SELECT count(DISTINCT user_id) FROM paid), 0) AS buyer_share,
       CAST(rank() OVER (ORDER BY purchases DESC) AS INTEGER) AS rank
FROM s
