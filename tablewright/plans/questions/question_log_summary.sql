WITH translated AS {{question_to_sql}}, favourites AS (
    SELECT dataset_name, intent, list(name ORDER BY times DESC, name)[:5] AS names
    FROM (SELECT *, count(*) AS times
          FROM (SELECT dataset_name, intent, unnest(predicted_columns) AS name FROM translated)
          GROUP BY ALL)
    GROUP BY 1, 2
)
SELECT dataset_name, intent, count(*) AS question_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset_name) AS intent_share,
       avg(confidence) AS mean_confidence,
       count(*) FILTER (len(explicit_columns || predicted_columns) = 0) AS unmatched_count,
       coalesce(names, []) AS top_predicted
FROM translated
LEFT JOIN favourites USING (dataset_name, intent)
GROUP BY dataset_name, intent, names
