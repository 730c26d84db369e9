SELECT count(*) AS total_rows,
       count(order_id) AS filled_order_id,
       count(user_id) AS filled_user_id,
       count(created_dt_msk) AS filled_created_dt_msk,
       count(created_ts_msk) AS filled_created_ts_msk,
       count(event_id) AS filled_event_id,
       count(cinema_circuit) AS filled_cinema_circuit,
       count(age_limit) AS filled_age_limit,
       count(currency_code) AS filled_currency_code,
       count(device_type_canonical) AS filled_device_type_canonical,
       count(revenue) AS filled_revenue,
       count(service_name) AS filled_service_name,
       count(tickets_count) AS filled_tickets_count,
       count(total) AS filled_total
FROM ticket_purchases
