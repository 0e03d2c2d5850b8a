WITH texts AS (
    SELECT dataset_name, column_name,
           regexp_extract_all(
               lower(concat_ws(' ', column_name, description, business_meaning, stype,
                               array_to_string(categories, ' '))),
               '[\pL\pN_]{2,}'
           ) AS tokens
    FROM column_catalog
), kept AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY dataset_name, column_name ORDER BY place) AS pair
    FROM (SELECT dataset_name, column_name, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    ANTI JOIN stop_words USING (word)
), counted AS (
    SELECT dataset_name, column_name, term, count(*)::INT AS term_count
    FROM (SELECT *, unnest([word, pair]) AS term FROM kept)
    WHERE term IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT counted.*, ln((1 + size) / (1 + count(*) OVER (PARTITION BY dataset_name, term))) + 1 AS idf
    FROM counted
    JOIN (SELECT dataset_name, count(*) AS size FROM column_catalog GROUP BY 1) USING (dataset_name)
)
SELECT *, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY dataset_name, column_name)) AS weight
FROM rated
