SELECT r.region_name,
       CAST(sum(p.revenue) AS DECIMAL(28,2)) AS total_revenue,
       count(p.order_id) AS total_orders,
       count(DISTINCT p.user_id) AS total_users,
       CAST(sum(p.tickets_count) AS BIGINT) AS total_tickets,
       CAST(sum(p.revenue) AS DOUBLE) / NULLIF(sum(p.tickets_count), 0) AS one_ticket_cost
FROM ticket_purchases p
LEFT JOIN ticket_events e ON e.event_id = p.event_id
LEFT JOIN ticket_cities c ON c.city_id = e.city_id
LEFT JOIN ticket_regions r ON r.region_id = c.region_id
WHERE p.currency_code = 'rub'
GROUP BY 1
ORDER BY total_revenue DESC NULLS FIRST, region_name ASC NULLS LAST
LIMIT 7
