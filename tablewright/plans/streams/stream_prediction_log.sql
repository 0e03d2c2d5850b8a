SELECT question_id, asked_at, asked_at::DATE AS log_date, dataset_name, question_text, intent, predicted_columns,
       confidence
FROM (SELECT DISTINCT question_id, make_timestamp(epoch_us(asked_at)) AS asked_at, question_text FROM question_log)
JOIN {{question_to_sql}} USING (question_id)
