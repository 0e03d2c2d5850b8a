WITH identifiers AS (
    SELECT DISTINCT dataset_name, lower(column_name) AS join_key FROM column_catalog WHERE purpose = 'identifier'
)
SELECT own.dataset_name, other.dataset_name AS other_dataset, list_sort(list(join_key)) AS shared_keys,
       (row_number() OVER (PARTITION BY own.dataset_name ORDER BY count(*) DESC, other.dataset_name))::INT AS join_rank
FROM identifiers own
JOIN identifiers other USING (join_key)
WHERE own.dataset_name <> other.dataset_name
GROUP BY 1, 2
