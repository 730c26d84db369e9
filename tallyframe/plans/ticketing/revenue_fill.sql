WITH g AS (
    SELECT event_id, currency_code, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS m
    FROM ticket_purchases WHERE revenue IS NOT NULL GROUP BY 1, 2
),
c AS (
    SELECT currency_code, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS m
    FROM ticket_purchases WHERE revenue IS NOT NULL GROUP BY 1
)
SELECT p.order_id, p.event_id, p.currency_code, p.revenue,
       coalesce(p.revenue, CAST(round(CAST(coalesce(g.m, c.m) AS DECIMAL(38,6)), 2) AS DECIMAL(18,2))) AS revenue_filled,
       p.revenue IS NULL AND coalesce(g.m, c.m) IS NOT NULL AS was_filled
FROM ticket_purchases p
LEFT JOIN g ON g.event_id = p.event_id AND g.currency_code = p.currency_code
LEFT JOIN c ON c.currency_code = p.currency_code
