WITH r AS (SELECT CAST(date_trunc('month', CAST(request_ts AS DATE)) AS DATE) AS month, channel FROM walk_requests),
agg AS (SELECT month, count(*) FILTER (WHERE channel = 'app') AS app, count(*) FILTER (WHERE channel = 'messenger_a') AS messenger_a, count(*) FILTER (WHERE channel = 'messenger_b') AS messenger_b, count(*) FILTER (WHERE channel = 'phone') AS phone, count(*) FILTER (WHERE channel = 'site_chat') AS site_chat, count(*) AS total FROM r GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM agg)
SELECT cal.month, CAST(coalesce(app, 0) AS BIGINT) AS app, CAST(coalesce(messenger_a, 0) AS BIGINT) AS messenger_a, CAST(coalesce(messenger_b, 0) AS BIGINT) AS messenger_b, CAST(coalesce(phone, 0) AS BIGINT) AS phone, CAST(coalesce(site_chat, 0) AS BIGINT) AS site_chat,
       CAST(coalesce(total, 0) - (coalesce(app, 0) + coalesce(messenger_a, 0) + coalesce(messenger_b, 0) + coalesce(phone, 0) + coalesce(site_chat, 0)) AS BIGINT) AS other,
       CAST(coalesce(total, 0) AS BIGINT) AS total
FROM cal LEFT JOIN agg ON agg.month = cal.month
