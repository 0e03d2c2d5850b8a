WITH measured AS (
    SELECT table_name, column_name,
           CASE WHEN stored_type = 'VARCHAR' THEN if(count(DISTINCT cell) / count(*) < 0.1, 'categorical', 'text')
                WHEN is_number THEN 'numerical'
                WHEN stored_type = 'BOOLEAN' THEN 'binary'
                ELSE 'unknown' END AS semantic_type,
           count(*) - count(cell) AS null_count,
           min(amount) AS min_value, max(amount) AS max_value,
           ' ranging from ' || arg_min(cell, exact) || ' to ' || arg_max(cell, exact) AS extent,
           coalesce(list_sort(list(DISTINCT cell) FILTER (cell IS NOT NULL)), []) AS labels,
           coalesce(list(cell ORDER BY row_key) FILTER (cell IS NOT NULL), [])[:3] AS first_cells
    FROM (SELECT *, if(is_number, try_cast(cell AS DECIMAL(38, 8)), NULL) AS exact FROM {{stored_cells}})
    GROUP BY table_name, column_name, stored_type, is_number
)
SELECT table_name, column_name, semantic_type,
       CASE WHEN regexp_matches(column_name, 'target|label') THEN 'target'
            WHEN contains(column_name, 'id') THEN 'identifier'
            ELSE 'feature' END AS purpose,
       null_count, min_value, max_value,
       if(semantic_type = 'categorical', labels, NULL) AS categories,
       if(semantic_type = 'unknown', NULL, first_cells) AS examples,
       concat('Auto-detected ', semantic_type, ' column',
              ' with ' || nullif(len(categories), 0) || ' categories', extent) AS description
FROM measured
