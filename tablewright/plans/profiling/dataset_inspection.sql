WITH seen AS (
    SELECT column_name, ordinal_position, stored_type, cell, count(*) AS copies, min(row_key) AS first_key
    FROM {{stored_cells}}
    WHERE table_name = 'census_people' AND row_key IN (SELECT person_id FROM census_people WHERE split_name = 'train')
    GROUP BY ALL
)
SELECT column_name, ordinal_position::INT AS ordinal,
       CASE stored_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(list(cell ORDER BY first_key) FILTER (cell IS NOT NULL), [])[:if(count(cell) <= 10, 10, 5)]
           AS sample_values
FROM seen
GROUP BY column_name, ordinal_position, stored_type
