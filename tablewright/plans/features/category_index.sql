WITH counted AS (
    SELECT column_name, cell AS category, amount, count(*) AS row_count,
           count(*) FILTER (split_name = 'train') AS train_rows
    FROM {{census_cells}}
    WHERE cell IS NOT NULL AND (starts_with(column_name, 'c_feature') OR column_name = 'target_col')
    GROUP BY ALL
)
SELECT column_name, category, row_count, train_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY amount, category) - 1)::INT AS full_code,
       if(train_rows > 0,
          row_number() OVER (PARTITION BY column_name, train_rows > 0 ORDER BY amount, category) - 1,
          NULL)::INT AS train_code,
       (count(*) FILTER (train_rows > 0) OVER (PARTITION BY column_name))::INT AS train_classes
FROM counted
