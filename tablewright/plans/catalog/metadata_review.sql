SELECT dataset_name, column_name,
       regexp_full_match(column_name, '[a-z][a-z0-9_]*[a-z0-9]') AS naming_convention,
       coalesce(length(description) >= 20, false) AS adequate_description,
       coalesce(length(business_purpose) >= 20, false) AS business_purpose_provided,
       coalesce(column_name <> '' AND description <> '' AND business_purpose <> '' AND data_type <> '', false)
           AS all_required_fields,
       flatten([
           if(description IS NULL OR business_purpose IS NULL OR data_type IS NULL, ['missing_field'], []),
           if(naming_convention, [], ['bad_name']),
           if(length(business_purpose) < 20, ['short_purpose'], []),
           if(data_type NOT IN ('numerical', 'categorical', 'text', 'datetime', 'boolean'), ['bad_data_type'], [])
       ]) AS errors,
       len(errors) = 0 AS is_valid
FROM column_catalog
