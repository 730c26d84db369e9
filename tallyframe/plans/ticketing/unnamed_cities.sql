SELECT * FROM ticket_cities WHERE city_name IS NULL
