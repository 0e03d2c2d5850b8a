WITH named AS (
    SELECT *,
           lower(subject_area || '_' || concept
                 || concat('_' || nullif(granularity, ''), '_' || nullif(value_type, ''))) AS column_name,
           CASE WHEN column_name IS NULL THEN 'missing_field'
                WHEN NOT regexp_full_match(column_name, '[a-z][a-z0-9_]*[a-z0-9]') THEN 'bad_name'
                WHEN coalesce(length(business_purpose), 0) < 20 THEN 'short_purpose' END AS fault
    FROM feature_requirements
)
SELECT requirement_id, dataset_name, column_name,
       array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(concept, '\pL+|\PL+')], '')
           || ' for ' || subject_area AS description,
       CASE WHEN column_name IS NULL THEN NULL
            WHEN contains(column_name, 'target') OR is_target THEN 'target'
            WHEN contains(column_name, 'id') OR is_identifier THEN 'identifier'
            ELSE 'feature' END AS ml_role,
       coalesce(owner_team, 'unknown') AS business_owner,
       coalesce(privacy_level, 'internal') AS privacy_level,
       coalesce(business_importance, 'medium') AS feature_importance,
       coalesce(fault, if(requirement_id = max(requirement_id) OVER (PARTITION BY dataset_name, column_name, fault),
                          'accepted', 'replaced')) AS status
FROM named
