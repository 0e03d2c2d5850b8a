WITH counted AS (
    SELECT table_name AS dataset_name, column_name, count(*) AS cells, count(*) - count(cell) AS missing
    FROM {{stored_cells}}
    GROUP BY ALL
)
SELECT dataset_name, max(cells) AS row_count, count(*) AS stored_columns,
       concat_ws(chr(10), any_value(summary), format('Shape: {} rows, {} columns', max(cells), count(*)),
                 'Missing values: ' || coalesce(
                     string_agg(column_name || ': ' || missing, ', ' ORDER BY column_name) FILTER (missing > 0), 'none'
                 )) AS summary
FROM counted
LEFT JOIN {{schema_summary_text}} USING (dataset_name)
GROUP BY 1
