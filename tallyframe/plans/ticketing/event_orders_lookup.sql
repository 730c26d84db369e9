WITH busiest AS (
    SELECT event_id FROM ticket_purchases WHERE event_id IS NOT NULL
    GROUP BY event_id ORDER BY count(*) DESC, event_id LIMIT 1
)
SELECT * FROM ticket_purchases WHERE event_id = (SELECT event_id FROM busiest)
ORDER BY order_id LIMIT 10
