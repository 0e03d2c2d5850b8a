SELECT dataset_name, column_name, type_mismatch,
       sum(is_outside::INT)::BIGINT AS range_violations,
       CASE WHEN count(is_unlisted) > 0
            THEN coalesce(list_sort(list(DISTINCT cell) FILTER (is_unlisted AND cell IS NOT NULL)), [])
       END AS invalid_values,
       sum(is_unlisted::INT)::BIGINT AS invalid_rows,
       sum(is_absent::INT)::BIGINT AS null_violations,
       count(*) FILTER (cell IS NULL) / count(*) AS missing_share,
       missing_share > 0.05 AS too_many_missing
FROM {{checked_cells}}
GROUP BY 1, 2, 3
