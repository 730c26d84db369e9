SELECT count(*) AS region_count FROM ticket_regions
