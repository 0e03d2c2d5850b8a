WITH features AS {{census_feature_values}}, scaling AS (
    SELECT feature_name, avg(filled) AS mean, stddev_pop(filled) AS deviation FROM features GROUP BY 1
)
SELECT person_id,
       list(coalesce((stored - mean) / nullif(deviation, 0), 0) ORDER BY is_indicator, feature_name) AS features
FROM features
JOIN scaling USING (feature_name)
GROUP BY 1
