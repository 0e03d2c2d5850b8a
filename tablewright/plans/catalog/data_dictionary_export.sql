SELECT dataset_name, column_name, d.description AS dataset_description,
       count(*) OVER (PARTITION BY dataset_name) AS total_columns,
       (row_number() OVER (PARTITION BY dataset_name ORDER BY ordinal, column_name))::INT AS "position",
       c.description, business_meaning AS business_purpose, stype AS data_type, purpose AS ml_role,
       missing_allowed IS FALSE AS is_required, valid_min, valid_max, categories AS valid_values, preprocessing_notes,
       coalesce(quality_checks, []) AS quality_checks,
       coalesce(privacy_level, 'internal') AS privacy_level,
       coalesce(business_owner, 'unknown') AS business_owner,
       coalesce(last_validation_date, 'never') AS last_validated
FROM column_catalog c
JOIN dataset_catalog d USING (dataset_name)
