SELECT person_id, list(stored ORDER BY is_indicator, feature_name) AS features,
       (count(*) FILTER (is_indicator AND stored = 1))::INT AS active_count
FROM {{census_feature_values}}
GROUP BY 1
