SELECT count(amount) AS purchases, sum(amount) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(amount) AS avg_amount, quantile_cont(amount, 0.5) AS median_amount,
       stddev_samp(amount) AS stddev_amount
FROM game_purchases WHERE amount IS NOT NULL
