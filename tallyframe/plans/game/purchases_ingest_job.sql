WITH d AS (SELECT DISTINCT * FROM game_purchases),
good AS (
    SELECT * FROM d
    WHERE amount IS NOT NULL AND NOT coalesce(amount < 0, FALSE)
      AND user_id IN (SELECT user_id FROM game_players)
      AND item_id IN (SELECT item_id FROM game_items)
)
SELECT DISTINCT ON (transaction_id) * FROM good
