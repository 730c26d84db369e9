WITH paid AS (SELECT * FROM game_purchases WHERE amount > 0),
per AS (SELECT item_id, count(*) AS n, sum(amount) AS s FROM paid GROUP BY 1),
top AS (SELECT * FROM per ORDER BY n DESC, item_id LIMIT 2)
SELECT (SELECT list(item_id ORDER BY n DESC, item_id) FROM top) AS items,
       CAST((SELECT sum(n) FROM top) AS DOUBLE) / NULLIF((SELECT count(*) FROM paid), 0) AS purchase_share,
       (SELECT sum(s) FROM top) / NULLIF((SELECT sum(amount) FROM paid), 0) AS spend_share,
       CAST((SELECT count(DISTINCT user_id) FROM paid WHERE item_id IN (SELECT item_id FROM top)) AS DOUBLE)
         / NULLIF((SELECT count(DISTINCT user_id) FROM paid), 0) AS buyer_share
