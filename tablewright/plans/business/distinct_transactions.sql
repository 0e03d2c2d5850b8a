SELECT DISTINCT *, make_timestamp(epoch_us(transaction_date)) AS utc_time
FROM customer_transactions
