WITH t AS (SELECT count(*) AS n FROM ticket_purchases),
v AS (
    SELECT 'negative_revenue' AS rule, count(*) FILTER (WHERE revenue < 0) AS violations FROM ticket_purchases
    UNION ALL SELECT 'null_revenue', count(*) FILTER (WHERE revenue IS NULL) FROM ticket_purchases
    UNION ALL SELECT 'date_outside_period',
                     count(*) FILTER (WHERE NOT (created_dt_msk BETWEEN DATE '2024-06-01' AND DATE '2024-10-31'))
              FROM ticket_purchases
    UNION ALL SELECT 'orphan_event', count(*) FROM ticket_purchases p
              WHERE NOT EXISTS (SELECT 1 FROM ticket_events e WHERE e.event_id = p.event_id)
    UNION ALL SELECT 'repeated_order_id', count(*) FROM ticket_purchases
              WHERE order_id IN (SELECT order_id FROM ticket_purchases GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'zero_tickets', count(*) FILTER (WHERE tickets_count = 0) FROM ticket_purchases
)
SELECT rule, CAST(violations AS BIGINT) AS violations, t.n AS total_rows,
       CAST(violations AS DOUBLE) / NULLIF(t.n, 0) AS share
FROM v CROSS JOIN t
