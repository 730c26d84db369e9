SELECT 'game_players' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS key_count,
       CAST((count(*) - count(user_id)) + (count(*) - count(payer)) + (count(*) - count(race_id)) + (count(*) - count(class_id)) + (count(*) - count(country_code)) + (count(*) - count(level)) + (count(*) - count(registered_on)) AS BIGINT) AS null_cells
FROM game_players
UNION ALL
SELECT 'game_purchases' AS table_name, count(*) AS row_count, count(DISTINCT transaction_id) AS key_count,
       CAST((count(*) - count(transaction_id)) + (count(*) - count(user_id)) + (count(*) - count(item_id)) + (count(*) - count(amount)) + (count(*) - count(purchase_date)) + (count(*) - count(seller_id)) AS BIGINT) AS null_cells
FROM game_purchases
UNION ALL
SELECT 'game_items' AS table_name, count(*) AS row_count, count(DISTINCT item_id) AS key_count,
       CAST((count(*) - count(item_id)) + (count(*) - count(item_name)) AS BIGINT) AS null_cells
FROM game_items
UNION ALL
SELECT 'game_races' AS table_name, count(*) AS row_count, count(DISTINCT race_id) AS key_count,
       CAST((count(*) - count(race_id)) + (count(*) - count(race_name)) AS BIGINT) AS null_cells
FROM game_races
