WITH own_words AS (
    SELECT DISTINCT dataset_name, column_name,
           unnest(regexp_extract_all(lower(business_meaning), '[^\s\v\pZ\x1c-\x1f\x85]{5,}')) AS word
    FROM column_catalog
)
SELECT dataset_name, own.column_name, other.column_name AS related_column, list_sort(list(word)) AS shared_words
FROM own_words own
JOIN column_catalog other USING (dataset_name)
WHERE own.column_name <> other.column_name AND contains(lower(other.business_meaning), word)
GROUP BY 1, 2, 3
