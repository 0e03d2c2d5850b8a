SELECT run_id, epoch_no, phase, task_name, task_type, row_count, loss, accuracy, auc, f1, mse, mae, rmse
FROM (
    SELECT *, 'binary' AS task_type FROM {{binary_metrics}}
    UNION ALL BY NAME
    SELECT *, 'categorical' AS task_type, f1_macro AS f1 FROM {{multiclass_metrics}}
    UNION ALL BY NAME
    SELECT *, 'regression' AS task_type, mse AS loss FROM {{regression_metrics}}
)
