WITH ranked AS (
    SELECT *, (rank() OVER by_logit + count(*) OVER by_logit) / 2 AS mid_rank
    FROM {{output_losses}}
    WHERE task_type = 'binary'
    WINDOW by_logit AS (PARTITION BY run_id, epoch_no, phase, task_name ORDER BY x)
)
SELECT run_id, epoch_no, phase, task_name, count(*) AS row_count,
       100 * avg((predicted = y_true)::INT) AS accuracy,
       coalesce((sum(mid_rank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2)
                / nullif(sum(y_true) * sum(1 - y_true), 0), 0.5) AS auc,
       coalesce(2 * sum(predicted * y_true) / nullif(sum(predicted + y_true), 0), 0) AS f1,
       avg(row_loss) AS loss
FROM ranked
GROUP BY 1, 2, 3, 4
