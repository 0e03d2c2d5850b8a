SELECT question_id, q.dataset_name, intent,
       coalesce(list(column_name ORDER BY ordinal, column_name) FILTER (is_entity), []) AS entities,
       coalesce(list(column_name ORDER BY ordinal, column_name) FILTER (is_metric), []) AS metrics,
       coalesce(list(column_name ORDER BY ordinal, column_name) FILTER (is_dimension), []) AS dimensions,
       time_phrases, compared_groups
FROM {{question_texts}} q
JOIN {{question_intent}} USING (question_id)
JOIN {{question_time_and_groups}} USING (question_id)
LEFT JOIN {{question_explicit_columns}} USING (question_id)
LEFT JOIN column_catalog USING (dataset_name, column_name)
GROUP BY question_id, q.dataset_name, intent, time_phrases, compared_groups
