WITH calls AS (
    SELECT * REPLACE (coalesce(purpose, 'feature') AS purpose),
           dense_rank() OVER (ORDER BY annotated_at, annotation_id) AS call_no
    FROM column_annotations
    WHERE stype IN ('categorical', 'numerical', 'text_embedded', 'text_tokenized', 'multicategorical', 'timestamp',
                    'sequence_numerical')
)
SELECT *, min(call_no) OVER (PARTITION BY dataset_name, column_name) AS first_call_no
FROM calls
QUALIFY row_number() OVER (PARTITION BY dataset_name, column_name ORDER BY call_no DESC) = 1
