SELECT run_id, epoch_no, phase, task_name, y_true::INT AS true_class, predicted AS predicted_class,
       count(*) AS row_count, sum(row_loss) AS total_loss
FROM {{output_losses}}
WHERE task_type <> 'regression'
GROUP BY ALL
