WITH RECURSIVE links AS (
    SELECT DISTINCT declared.*
    FROM (SELECT dataset_name, column_name, unnest(related_columns) AS linked FROM column_catalog) declared
    JOIN column_catalog c ON c.dataset_name = declared.dataset_name AND c.column_name = declared.linked
), waves AS (
    SELECT dataset_name, column_name, [column_name] AS newest, [column_name] AS seen, 0 AS hops FROM column_catalog
    UNION ALL
    SELECT w.dataset_name, w.column_name, list(DISTINCT linked), list_concat(seen, list(DISTINCT linked)), hops + 1
    FROM waves w
    JOIN links l ON l.dataset_name = w.dataset_name AND list_contains(newest, l.column_name)
    WHERE NOT list_contains(seen, linked)
    GROUP BY w.dataset_name, w.column_name, seen, hops
)
SELECT dataset_name, column_name, unnest(newest) AS reached_column, hops FROM waves WHERE hops > 0
