WITH cells AS (
    SELECT DISTINCT row_key AS transaction_id, column_name AS source_column, column_name || '_' || cell AS feature_name
    FROM {{stored_cells}}
    WHERE table_name = 'customer_transactions' AND cell IS NOT NULL
      AND column_name IN ('customer_segment', 'customer_region', 'product_category', 'channel', 'customer_id')
)
SELECT *, dense_rank() OVER (ORDER BY feature_name) - 1 AS feature_index, 1 AS indicator FROM cells
