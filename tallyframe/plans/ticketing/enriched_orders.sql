WITH geo AS (
    SELECT e.event_id, e.event_name_code, e.event_type_main, e.city_id, c.city_name, c.region_id, r.region_name
    FROM ticket_events e
    LEFT JOIN ticket_cities c ON c.city_id = e.city_id
    LEFT JOIN ticket_regions r ON r.region_id = c.region_id
)
SELECT p.*, g.event_name_code, g.event_type_main, g.city_id, g.city_name, g.region_id, g.region_name
FROM ticket_purchases p LEFT JOIN geo g ON g.event_id = p.event_id
