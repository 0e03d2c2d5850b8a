SELECT dataset_name, column_name, ordinal IS NOT NULL AS is_found,
       if(is_found,
          concat(column_name, ': ', description, ' (', stype, ', ', purpose, ')'),
          concat('Column ''', column_name, ''' not found in schema')) AS description_line
FROM (SELECT DISTINCT dataset_name, column_name FROM column_annotations)
LEFT JOIN column_catalog USING (dataset_name, column_name)
