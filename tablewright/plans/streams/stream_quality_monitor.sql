SELECT load_day, column_name, rule_name, count(*) AS checked_rows, count(*) FILTER (is_broken) AS violations
FROM (SELECT DISTINCT transaction_id, make_timestamp(epoch_us(received_at))::DATE AS load_day
      FROM customer_transactions)
JOIN {{transaction_rule_outcomes}} USING (transaction_id)
GROUP BY 1, 2, 3
