SELECT currency_code,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(sum(revenue) FILTER (WHERE revenue >= 0) AS DECIMAL(28,2)) AS net_revenue,
       count(*) FILTER (WHERE revenue < 0) AS removed_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE revenue < 0), 0) AS DECIMAL(28,2)) AS removed_revenue
FROM ticket_purchases GROUP BY 1
