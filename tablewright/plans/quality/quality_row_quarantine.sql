SELECT transaction_id,
       coalesce(list_sort(list(column_name || ':' || rule_name) FILTER (is_broken)), []) AS broken_rules,
       count(*) FILTER (is_broken) = 0 AS is_clean
FROM (SELECT DISTINCT transaction_id FROM customer_transactions)
LEFT JOIN {{transaction_rule_outcomes}} USING (transaction_id)
GROUP BY 1
