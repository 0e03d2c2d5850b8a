WITH used AS (
    SELECT *, y_true::INT AS truth FROM {{output_losses}} WHERE task_type = 'categorical'
), by_class AS (
    SELECT run_id, epoch_no, phase, task_name, code, avg((truth = predicted)::INT) AS f1
    FROM (SELECT *, unnest([truth, predicted]) AS code FROM used)
    GROUP BY ALL
), averaged AS (
    SELECT run_id, epoch_no, phase, task_name, avg(f1) AS f1_macro FROM by_class GROUP BY ALL
)
SELECT run_id, epoch_no, phase, task_name, count(*) AS row_count,
       100 * avg((truth = predicted)::INT) AS accuracy, any_value(f1_macro) AS f1_macro,
       coalesce(2 * count(*) FILTER (truth = 1 AND predicted = 1)
                / nullif(sum(truth + predicted) FILTER (truth <= 1 AND predicted <= 1), 0), 0) AS f1_one_vs_zero,
       avg(row_loss) AS loss
FROM used
JOIN averaged USING (run_id, epoch_no, phase, task_name)
GROUP BY 1, 2, 3, 4
