WITH latest AS {{latest_annotations}}
SELECT dataset_name, column_name, ordinal::BIGINT AS ordinal, description, stype, purpose, categories,
       preprocessing_notes, business_meaning, NULL::BIGINT AS annotation_id, 'kept' AS outcome
FROM column_catalog
ANTI JOIN latest USING (dataset_name, column_name)
UNION ALL
SELECT dataset_name, column_name, ordinal, a.description, a.stype, a.purpose, a.categories,
       a.preprocessing_notes, a.business_meaning, annotation_id, 'updated'
FROM column_catalog
JOIN latest a USING (dataset_name, column_name)
UNION ALL
SELECT dataset_name, column_name,
       (SELECT coalesce(max(ordinal), 0) FROM column_catalog c WHERE c.dataset_name = a.dataset_name)
           + row_number() OVER (PARTITION BY dataset_name ORDER BY first_call_no),
       description, stype, purpose, categories, preprocessing_notes, business_meaning, annotation_id, 'inserted'
FROM latest a
ANTI JOIN column_catalog USING (dataset_name, column_name)
