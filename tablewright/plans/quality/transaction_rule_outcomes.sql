SELECT DISTINCT *
FROM (
    SELECT row_key AS transaction_id, column_name,
           unnest(['range', 'category', 'not_null']) AS rule_name,
           unnest([if(has_bound, is_outside, NULL), is_unlisted, is_absent]) AS is_broken
    FROM {{checked_cells}}
    WHERE dataset_name = 'customer_transactions'
)
WHERE is_broken IS NOT NULL
