WITH cells AS (
    SELECT person_id, split_name, column_name, coalesce(cell, 'Unknown') AS category
    FROM {{census_cells}}
    WHERE starts_with(column_name, 'c_feature')
), learned AS (
    SELECT column_name, coalesce(list_sort(list(DISTINCT category) FILTER (split_name = 'train')), []) AS known
    FROM cells
    GROUP BY 1
)
SELECT person_id, split_name,
       list(coalesce(list_position(known, category) - 1, len(known))::INT ORDER BY column_name) AS codes,
       (count(*) FILTER (NOT list_contains(known, category)))::INT AS unseen_count
FROM cells
JOIN learned USING (column_name)
GROUP BY 1, 2
