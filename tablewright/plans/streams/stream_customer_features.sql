SELECT customer_id, count(*) AS transaction_count,
       avg(transaction_amount_usd) AS amount_average_transaction_usd,
       coalesce(sum(transaction_amount_usd), 0)::DOUBLE AS lifetime_value,
       max(utc_time) AS timestamp_last_transaction,
       (list(customer_segment ORDER BY utc_time, transaction_id) FILTER (utc_time IS NOT NULL))[-1] AS latest_segment
FROM {{distinct_transactions}}
WHERE customer_id IS NOT NULL
GROUP BY 1
