SELECT c.cust_id AS customer_id,
       sha256(c.natid) AS id_hash_anonymized,
       (DATE '2025-06-01' - c.opn_dt)::INT AS duration_customer_tenure_days,
       count(*) FILTER (t.utc_time >= TIMESTAMP '2025-06-01' - INTERVAL 720 HOURS) AS count_transactions_last_30_days,
       max(t.utc_time) AS timestamp_last_transaction,
       avg(t.transaction_amount_usd) AS amount_average_transaction_usd,
       coalesce(sum(t.transaction_amount_usd), 0)::DOUBLE AS target_customer_lifetime_value,
       coalesce(sum(t.transaction_amount_usd), 0) >= 5000 AS flag_is_high_value_customer,
       coalesce(bool_or(t.channel = 'mobile'), false) AS flag_uses_mobile_banking
FROM legacy_customers c
LEFT JOIN {{distinct_transactions}} t ON t.customer_id = c.cust_id AND t.utc_time < TIMESTAMP '2025-06-01'
GROUP BY c.cust_id, c.natid, c.opn_dt
