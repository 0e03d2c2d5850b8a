SELECT *, count(*) OVER (PARTITION BY join_key) - 1 AS partner_count
FROM (SELECT DISTINCT dataset_name, lower(column_name) AS join_key FROM column_catalog WHERE purpose = 'identifier')
