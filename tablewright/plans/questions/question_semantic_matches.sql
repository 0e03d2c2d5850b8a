WITH weights AS {{column_term_weights}}, texts AS (
    SELECT *, regexp_extract_all(text, '[\pL\pN_]{2,}') AS tokens FROM {{question_texts}}
), kept AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY question_id ORDER BY place) AS pair
    FROM (SELECT question_id, dataset_name, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    ANTI JOIN stop_words USING (word)
), asked AS (
    SELECT question_id, dataset_name, term,
           sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY question_id)) AS asked_weight
    FROM (SELECT *, unnest([word, pair]) AS term FROM kept)
    JOIN (SELECT DISTINCT dataset_name, term, idf FROM weights) USING (dataset_name, term)
    GROUP BY 1, 2, 3
)
SELECT question_id, column_name, sum(asked_weight * weight) AS similarity
FROM asked
JOIN weights USING (dataset_name, term)
GROUP BY 1, 2
HAVING similarity > 0.1
