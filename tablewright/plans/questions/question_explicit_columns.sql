WITH flagged AS (
    SELECT question_id, column_name,
           column_name <> '' AND contains(text, lower(column_name)) AS is_named,
           len([w FOR w IN regexp_extract_all(lower(coalesce(description, '')), '[^\s\v\pZ\x1c-\x1f\x85]+')
                IF contains(text, w)]) > 0 AS is_described,
           len([k FOR k IN ['revenue', 'sales', 'profit', 'cost', 'price', 'amount', 'count', 'quantity', 'rate',
                            'percentage', 'score', 'performance', 'efficiency', 'productivity']
                IF contains(text, k) AND (contains(lower(description), k) OR contains(lower(business_meaning), k))
           ]) > 0 AS is_metric,
           len([v FOR v IN coalesce(categories, []) IF v <> '' AND contains(text, lower(v))]) > 0 AS has_category,
           stype IS NOT DISTINCT FROM 'categorical' AS is_categorical
    FROM {{question_texts}}
    JOIN column_catalog USING (dataset_name)
)
SELECT question_id, column_name, is_named OR is_described AS is_entity, is_metric,
       is_categorical AND (is_named OR has_category) AS is_dimension
FROM flagged
WHERE is_entity OR is_metric OR is_dimension
