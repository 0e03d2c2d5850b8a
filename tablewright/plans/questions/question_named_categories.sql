WITH listed AS (
    SELECT *, array_to_string(regexp_extract_all(lower(category), '[\pL\pN_]+'), ' ') AS spelled
    FROM (SELECT DISTINCT dataset_name, column_name, unnest(categories) AS category
          FROM column_catalog
          WHERE stype = 'categorical')
), asked AS (
    SELECT *, array_to_string(regexp_extract_all(text, '[\pL\pN_]+'), ' ') AS spelled FROM {{question_texts}}
)
SELECT question_id, column_name, category
FROM asked
JOIN listed USING (dataset_name)
WHERE listed.spelled <> '' AND contains(' ' || asked.spelled || ' ', ' ' || listed.spelled || ' ')
