WITH named AS (
    SELECT dataset_name, column_name, unnest(regexp_extract_all(lower(column_name), '\p{L}{3,}')) AS word
    FROM column_catalog
), asked AS (
    SELECT question_id, dataset_name, unnest(regexp_extract_all(lower(question_text), '\p{L}{3,}')) AS word
    FROM question_log
), keys AS (
    SELECT dataset_name, lower(column_name) AS join_key FROM column_catalog WHERE purpose = 'identifier'
), lacking AS (
    SELECT DISTINCT * FROM asked ANTI JOIN named USING (dataset_name, word) ANTI JOIN stop_words USING (word)
)
SELECT question_id, lacking.word, named.dataset_name AS other_dataset, column_name, own.join_key
FROM lacking
JOIN keys own USING (dataset_name)
JOIN keys other ON other.join_key = own.join_key
JOIN named ON named.dataset_name = other.dataset_name AND named.word = lacking.word
QUALIFY row_number() OVER (
    PARTITION BY question_id, lacking.word ORDER BY length(column_name), column_name, other_dataset, own.join_key
) = 1
