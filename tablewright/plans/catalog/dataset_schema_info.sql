WITH ordered AS (
    SELECT dataset_name,
           coalesce(
               list({name: column_name, role: coalesce(purpose, 'feature'), stype: stype, tier: feature_level}
                    ORDER BY ordinal, column_name) FILTER (column_name IS NOT NULL),
               []
           ) AS entries
    FROM column_catalog
    FULL JOIN dataset_catalog USING (dataset_name)
    GROUP BY 1
)
SELECT dataset_name, len(entries) AS column_count,
       len([e FOR e IN entries IF e.role = 'feature']) AS feature_count,
       len([e FOR e IN entries IF e.role = 'target']) AS target_count,
       [e.name FOR e IN entries IF e.role = 'feature' AND e.stype = 'categorical'] AS categorical_features,
       [e.name FOR e IN entries IF e.role = 'feature' AND e.stype = 'numerical'] AS numerical_features,
       [e.name FOR e IN entries IF e.role = 'target'] AS target_columns,
       [e.name FOR e IN entries IF e.role = 'identifier'] AS identifier_columns,
       [e.name FOR e IN entries IF e.tier = 'raw_data'] AS base_columns,
       [e.name FOR e IN entries IF e.tier = 'enriched'] AS enriched_columns,
       [e.name FOR e IN entries IF e.tier = 'engineered'] AS engineered_columns
FROM ordered
