SELECT transaction_id, customer_id,
       count(*) OVER recent AS count_transactions_last_30_days,
       avg(transaction_amount_usd) OVER recent AS amount_average_last_30_days
FROM {{distinct_transactions}}
WHERE customer_id IS NOT NULL AND utc_time IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY utc_time RANGE INTERVAL 720 HOURS PRECEDING)
