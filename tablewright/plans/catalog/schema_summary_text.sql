WITH paragraphs AS (
    SELECT dataset_name, ordinal, column_name,
           concat_ws(
               chr(10) || '  ',
               concat(chr(10), '- ', column_name, ': ', description),
               concat('Type: ', data_type, ' (', stype, ')'),
               concat('Purpose: ', purpose),
               'Unit: ' || nullif(unit, ''),
               'Range: (' || try_cast(valid_min::VARCHAR AS DECIMAL(38, 2))
                   || ', ' || try_cast(valid_max::VARCHAR AS DECIMAL(38, 2)) || ')',
               'Categories: [''' || list_aggregate(categories, 'string_agg', ''', ''') || ''']',
               'Examples: [''' || list_aggregate(examples, 'string_agg', ''', ''') || ''']'
           ) || chr(10) AS paragraph
    FROM column_catalog
)
SELECT dataset_name, count(column_name) AS column_count,
       concat('Dataset: ', dataset_name, chr(10), description, chr(10), chr(10), 'Columns:', chr(10),
              string_agg(paragraph, '' ORDER BY ordinal, column_name)) AS summary
FROM dataset_catalog
LEFT JOIN paragraphs USING (dataset_name)
GROUP BY dataset_name, description
