SELECT DISTINCT 'device_type_canonical' AS column_name, device_type_canonical AS value FROM ticket_purchases
UNION ALL
SELECT DISTINCT 'currency_code', currency_code FROM ticket_purchases
UNION ALL
SELECT DISTINCT 'event_type_main', event_type_main FROM ticket_events
