WITH batches AS (
    SELECT run_id, epoch_no, phase, task_name, batch_no, count(*) AS size, avg(row_loss) AS batch_loss
    FROM {{output_losses}}
    GROUP BY ALL
)
SELECT run_id, epoch_no, phase, task_name, sum(size)::BIGINT AS row_count, count(*) AS batch_count,
       avg(batch_loss) AS task_loss, sum(avg(batch_loss)) OVER (PARTITION BY run_id, epoch_no, phase) AS total_loss
FROM batches
GROUP BY 1, 2, 3, 4
