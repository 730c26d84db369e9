SELECT e.event_type_main, count(p.order_id) AS event_type_count
FROM ticket_purchases p LEFT JOIN ticket_events e ON e.event_id = p.event_id
GROUP BY 1 ORDER BY 2 DESC
