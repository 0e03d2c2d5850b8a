WITH members AS (
    SELECT *, unnest(['c_feature_5', 'c_feature_6']) AS attribute_name,
           unnest([coalesce(c_feature_5, 'Unknown'), coalesce(c_feature_6, 'Unknown')]) AS group_value,
           avg(predicted) OVER (PARTITION BY run_id, epoch_no, task_name) AS task_rate
    FROM {{output_losses}}
    JOIN census_people USING (person_id)
    WHERE task_type = 'binary' AND phase = 'val'
)
SELECT run_id, epoch_no, task_name, attribute_name, group_value, count(*) AS row_count,
       avg(predicted) AS positive_rate, any_value(task_rate) AS overall_rate, positive_rate - overall_rate AS rate_gap,
       100 * avg((predicted = y_true)::INT) AS accuracy
FROM members
GROUP BY 1, 2, 3, 4, 5
