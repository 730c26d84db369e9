SELECT 'age_limit' AS column_name, CAST(age_limit AS VARCHAR) AS value, count(order_id) AS total_orders
FROM ticket_purchases GROUP BY 2
UNION ALL
SELECT 'device_type_canonical', device_type_canonical, count(order_id) FROM ticket_purchases GROUP BY 2
UNION ALL
SELECT 'service_name', service_name, count(order_id) FROM ticket_purchases GROUP BY 2
