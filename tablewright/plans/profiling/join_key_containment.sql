WITH keys AS (
    SELECT 'customer_transactions.customer_id' AS from_column, 'legacy_customers.cust_id' AS to_column,
           customer_id AS id
    FROM customer_transactions
    UNION ALL SELECT 'legacy_customers.cust_id', 'customer_transactions.customer_id', cust_id FROM legacy_customers
    UNION ALL SELECT 'model_outputs.person_id', 'census_people.person_id', person_id FROM model_outputs
    UNION ALL SELECT 'census_people.person_id', 'model_outputs.person_id', person_id FROM census_people
)
SELECT own.from_column, own.to_column, count(*) AS row_count, count(*) - count(own.id) AS null_rows,
       count(other.id) AS matched_rows, count(DISTINCT own.id) AS key_count, count(DISTINCT other.id) AS matched_keys,
       matched_keys / nullif(key_count, 0) AS containment
FROM keys own
LEFT JOIN (SELECT DISTINCT * FROM keys) other ON other.from_column = own.to_column AND other.id = own.id
GROUP BY 1, 2
