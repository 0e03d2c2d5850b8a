SELECT dataset_name, column_name, 'range' AS rule_name, valid_min, valid_max, NULL::VARCHAR[] AS allowed_values
FROM column_catalog
WHERE data_type = 'numerical' AND (valid_min IS NOT NULL OR valid_max IS NOT NULL)
UNION ALL
SELECT dataset_name, column_name, 'category', NULL, NULL, categories
FROM column_catalog
WHERE data_type = 'categorical' AND len(categories) > 0
UNION ALL
SELECT dataset_name, column_name, 'not_null', NULL, NULL, NULL FROM column_catalog WHERE NOT missing_allowed
