WITH uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', created_dt_msk) AS DATE) AS week
    FROM ticket_purchases WHERE currency_code = 'rub'
),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM uw),
cells AS (
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS users_returned
    FROM c GROUP BY 1, 2
),
sized AS (
    SELECT *, max(CASE WHEN week_offset = 0 THEN users_returned END) OVER (PARTITION BY cohort_week) AS cohort_size FROM cells
)
SELECT cohort_week, week_offset, users_returned, cohort_size,
       CAST(round(CAST(100.0 * users_returned / cohort_size AS DECIMAL(38,12)), 2) AS DOUBLE) AS retention_rate
FROM sized ORDER BY cohort_week, week_offset
