SELECT e.event_type_main,
       CAST(sum(p.revenue) AS DECIMAL(28,2)) AS total_revenue,
       count(p.order_id) AS total_orders,
       CAST(sum(p.revenue) AS DOUBLE) / NULLIF(count(p.revenue), 0) AS avg_revenue_per_order,
       count(DISTINCT e.event_name_code) AS total_event_name,
       CAST(sum(p.tickets_count) AS DOUBLE) / NULLIF(count(p.tickets_count), 0) AS avg_tickets,
       CAST(sum(p.revenue) AS DOUBLE) / NULLIF(sum(p.tickets_count), 0) AS avg_ticket_revenue,
       CAST(round(CAST(sum(p.revenue) / NULLIF((SELECT sum(revenue) FROM ticket_purchases WHERE currency_code = 'rub'), 0)
                      AS DECIMAL(38,12)), 3) AS DOUBLE) AS revenue_share
FROM ticket_purchases p LEFT JOIN ticket_events e ON e.event_id = p.event_id
WHERE p.currency_code = 'rub'
GROUP BY 1 ORDER BY total_orders DESC
