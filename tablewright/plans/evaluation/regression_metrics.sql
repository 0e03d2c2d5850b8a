SELECT run_id, epoch_no, phase, task_name, count(*) AS row_count,
       avg(row_loss) AS mse, avg(abs(x - y_true)) AS mae, sqrt(avg(row_loss)) AS rmse
FROM {{output_losses}}
WHERE task_type = 'regression'
GROUP BY 1, 2, 3, 4
