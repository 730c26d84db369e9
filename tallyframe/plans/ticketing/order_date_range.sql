SELECT min(created_dt_msk) AS first_date, max(created_dt_msk) AS last_date FROM ticket_purchases
