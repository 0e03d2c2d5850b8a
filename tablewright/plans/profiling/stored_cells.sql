-- Every cell of the stored tables as text, with its row's key and its column's type.
WITH cells AS (
    SELECT 'census_people' AS table_name, *
    FROM (SELECT person_id AS row_key, COLUMNS(*)::VARCHAR FROM census_people)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL BY NAME
    SELECT 'customer_transactions' AS table_name, *
    FROM (SELECT transaction_id AS row_key, COLUMNS(*)::VARCHAR FROM customer_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL BY NAME
    SELECT 'legacy_customers' AS table_name, *
    FROM (SELECT cust_id AS row_key, COLUMNS(*)::VARCHAR FROM legacy_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
)
SELECT cells.*, c.ordinal_position, c.data_type AS stored_type,
       regexp_full_match(c.data_type, 'INTEGER|BIGINT|DOUBLE|DECIMAL\(.*\)') AS is_number,
       if(is_number, try_cast(cell AS DOUBLE), NULL) AS amount
FROM cells
JOIN information_schema.columns c USING (table_name, column_name)
