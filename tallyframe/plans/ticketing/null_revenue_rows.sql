SELECT order_id, revenue FROM ticket_purchases WHERE revenue IS NULL
