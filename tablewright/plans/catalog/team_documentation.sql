SELECT dataset_name, column_name, schema_version,
       coalesce(business_meaning <> '', false) AS in_glossary,
       if(in_glossary, business_meaning, NULL) AS definition,
       if(in_glossary, coalesce(business_owner, 'unknown'), NULL) AS owner_name,
       if(in_glossary, coalesce(feature_importance, 'unknown'), NULL) AS impact,
       stype AS semantic_type, nullif(preprocessing_notes, '') AS preprocessing,
       flatten([
           if(data_type = 'numerical' AND (valid_min IS NOT NULL OR valid_max IS NOT NULL), ['range'], []),
           if(data_type = 'categorical' AND len(categories) > 0, ['category'], []),
           if(NOT missing_allowed, ['not_null'], [])
       ]) AS quality_rules
FROM column_catalog
LEFT JOIN dataset_catalog USING (dataset_name)
