SELECT currency_code,
       CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_revenue,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       stddev_samp(CAST(revenue AS DOUBLE)) AS std_dev_revenue,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM ticket_purchases GROUP BY 1
