WITH mentioned AS {{question_explicit_columns}}, related AS (
    SELECT DISTINCT question_id, related_column AS column_name, 0.5::DOUBLE AS related_score
    FROM mentioned
    JOIN {{question_texts}} USING (question_id)
    JOIN {{related_columns_by_meaning}} USING (dataset_name, column_name)
), scored AS (
    SELECT question_id, column_name, ordinal,
           CASE WHEN intent = 'aggregation' AND regexp_matches(lower(column_name), 'id|timestamp|date') THEN 0.8
                WHEN intent = 'aggregation' AND stype = 'numerical' THEN 0.6
                WHEN intent = 'comparison' AND stype = 'categorical'
                     AND contains(lower(business_meaning), 'demographic') THEN 0.7
                WHEN intent = 'trend' AND (regexp_matches(lower(column_name), 'date|time') OR stype = 'timestamp')
                     THEN 0.9 END AS rule_score,
           CASE WHEN is_entity IS NOT NULL THEN 'explicit'
                WHEN similarity IS NOT NULL THEN 'semantic_similarity'
                WHEN rule_score IS NOT NULL THEN 'business_rules'
                WHEN related_score IS NOT NULL THEN 'metadata_relationships' END AS source,
           if(source = 'explicit', 1, coalesce(similarity, rule_score, related_score)) AS score
    FROM {{question_texts}}
    JOIN {{question_intent}} USING (question_id)
    JOIN column_catalog USING (dataset_name)
    LEFT JOIN mentioned USING (question_id, column_name)
    LEFT JOIN {{question_semantic_matches}} USING (question_id, column_name)
    LEFT JOIN related USING (question_id, column_name)
)
SELECT question_id, column_name, source, score,
       (row_number() OVER (
           PARTITION BY question_id ORDER BY source <> 'explicit', round(score, 9) DESC, ordinal, column_name
       ))::INT AS relevance_rank
FROM scored
WHERE source IS NOT NULL
