SELECT 'ticket_purchases' AS table_name, count(order_id) AS total_count, count(DISTINCT order_id) AS distinct_count
FROM ticket_purchases
UNION ALL
SELECT 'ticket_events', count(*), count(DISTINCT event_id) FROM ticket_events
