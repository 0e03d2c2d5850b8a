SELECT dataset_name, column_name, d.description AS dataset_description,
       (row_number() OVER (PARTITION BY dataset_name ORDER BY ordinal, column_name))::INT AS "position",
       c.description, data_type, stype, purpose, unit,
       if(isfinite(valid_min), valid_min, NULL) AS valid_min, if(isfinite(valid_max), valid_max, NULL) AS valid_max,
       categories, missing_allowed, examples, preprocessing_notes, business_meaning
FROM column_catalog c
LEFT JOIN dataset_catalog d USING (dataset_name)
