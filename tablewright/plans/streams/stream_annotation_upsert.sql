SELECT dataset_name, column_name, annotation_id, make_timestamp(epoch_us(annotated_at)) AS annotated_at,
       description, stype, purpose, categories, preprocessing_notes, business_meaning
FROM {{latest_annotations}}
