WITH aids AS (
    SELECT dataset_name,
           coalesce(COLUMNS('^(description|business_meaning|business_owner|privacy_level)$'), '') <> '' AS "\0",
           if(data_type = 'numerical', coalesce(unit, '') <> '', NULL) AS unit,
           if(data_type = 'numerical', valid_min IS NOT NULL OR valid_max IS NOT NULL, NULL) AS valid_range,
           if(data_type = 'categorical', coalesce(list_count(categories), 0) > 0, NULL) AS categories,
           coalesce(list_count(examples), 0) > 0 AS examples
    FROM column_catalog
)
SELECT dataset_name, field_name, count(*) AS needed, count(*) FILTER (is_provided) AS provided,
       provided / needed AS coverage
FROM aids
UNPIVOT (is_provided FOR field_name IN (COLUMNS(* EXCLUDE dataset_name)))
GROUP BY 1, 2
