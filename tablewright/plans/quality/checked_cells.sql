-- Every annotated cell with the outcome of each check, null where the check doesn't apply.
SELECT dataset_name, s.column_name, row_key, cell,
       coalesce(data_type = 'numerical' AND NOT is_number, false) AS type_mismatch,
       coalesce(valid_min, valid_max) IS NOT NULL AS has_bound,
       CASE WHEN data_type = 'numerical' AND is_number
            THEN coalesce((amount < valid_min AND NOT isnan(valid_min)) OR amount > valid_max, false)
       END AS is_outside,
       CASE WHEN data_type = 'categorical' AND len(categories) > 0 AND stored_type IN ('VARCHAR', 'INTEGER', 'BIGINT')
            THEN cell IS NULL OR NOT list_contains(categories, cell)
       END AS is_unlisted,
       CASE WHEN NOT missing_allowed THEN cell IS NULL END AS is_absent
FROM {{stored_cells}} s
JOIN column_catalog c ON c.dataset_name = s.table_name AND c.column_name = s.column_name
