SELECT question_id, dataset_name, intent,
       coalesce(list(column_name ORDER BY relevance_rank) FILTER (source = 'explicit'), []) AS explicit_columns,
       coalesce(list(column_name ORDER BY relevance_rank) FILTER (source <> 'explicit'), [])[:5] AS predicted_columns,
       coalesce(sum(score * if(source = 'explicit', 0.8, 0.2)) / sum(if(source = 'explicit', 0.8, 0.2)), 0)
           AS confidence
FROM {{question_texts}}
JOIN {{question_intent}} USING (question_id)
LEFT JOIN {{question_column_relevance}} USING (question_id)
GROUP BY 1, 2, 3
