WITH cells AS (
    SELECT DISTINCT row_key AS transaction_id, c.ordinal, c.column_name, purpose, stype, stored_type, is_number, amount,
           (dense_rank() OVER (PARTITION BY c.column_name ORDER BY coalesce(cell, 'Unknown')) - 1)::INT AS code
    FROM {{stored_cells}} s
    LEFT JOIN column_catalog c ON c.dataset_name = s.table_name AND c.column_name = s.column_name
    WHERE table_name = 'customer_transactions'
)
SELECT transaction_id,
       coalesce(list(amount ORDER BY ordinal, column_name)
                FILTER (purpose = 'feature' AND stype = 'numerical' AND is_number), []) AS numerical,
       coalesce(list(code ORDER BY ordinal, column_name)
                FILTER (purpose = 'feature' AND stype = 'categorical' AND stored_type = 'VARCHAR'), []) AS categorical,
       coalesce(list(amount ORDER BY ordinal, column_name) FILTER (purpose = 'target' AND is_number), []) AS targets
FROM cells
GROUP BY 1
