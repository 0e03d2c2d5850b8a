SELECT DISTINCT question_id, dataset_name, lower(coalesce(question_text, '')) AS text FROM question_log
