WITH weights AS {{column_term_weights}}, candidates AS (
    SELECT question_id, dataset_name, other_dataset, shared_keys,
           CASE intent WHEN 'aggregation' THEN 'numerical' WHEN 'comparison' THEN 'categorical'
                       WHEN 'trend' THEN 'timestamp' END AS needed
    FROM {{question_texts}}
    JOIN {{question_intent}} USING (question_id)
    JOIN {{joinable_datasets}} USING (dataset_name)
), texts AS (
    SELECT *, regexp_extract_all(text, '[\pL\pN_]{2,}') AS tokens FROM {{question_texts}}
), kept AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY question_id ORDER BY place) AS pair
    FROM (SELECT question_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    ANTI JOIN stop_words USING (word)
), asked AS (
    SELECT question_id, dataset_name, other_dataset, term,
           sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY question_id, other_dataset)) AS asked_weight
    FROM (SELECT question_id, unnest([word, pair]) AS term FROM kept)
    JOIN candidates USING (question_id)
    JOIN (SELECT DISTINCT dataset_name AS other_dataset, term, idf FROM weights) USING (other_dataset, term)
    GROUP BY 1, 2, 3, 4
), alike AS (
    SELECT question_id, dataset_name, other_dataset, column_name, sum(asked_weight * weight) AS similarity
    FROM asked
    JOIN (SELECT dataset_name AS other_dataset, column_name, term, weight FROM weights) USING (other_dataset, term)
    GROUP BY 1, 2, 3, 4
    HAVING similarity > 0.1
), gained AS (
    SELECT question_id, other_dataset, max(similarity) AS best,
           list(alike.column_name ORDER BY entry.ordinal, alike.column_name) AS names
    FROM alike
    JOIN column_catalog entry ON entry.dataset_name = other_dataset AND entry.column_name = alike.column_name
    ANTI JOIN column_catalog own
        ON own.dataset_name = alike.dataset_name AND lower(own.column_name) = lower(alike.column_name)
    GROUP BY 1, 2
), judged AS (
    SELECT question_id, dataset_name, other_dataset, shared_keys,
           coalesce(names, []) AS matched_columns, coalesce(best, 0) AS score,
           EXISTS (FROM column_catalog entry WHERE entry.dataset_name = other_dataset AND stype = needed)
           AND NOT EXISTS (FROM column_catalog own WHERE own.dataset_name = candidates.dataset_name AND stype = needed)
           AS fills_need
    FROM candidates
    LEFT JOIN gained USING (question_id, other_dataset)
)
SELECT *, (row_number() OVER ranking)::INT AS join_rank
FROM judged
WHERE fills_need OR len(matched_columns) > 0
WINDOW ranking AS (PARTITION BY question_id ORDER BY fills_need DESC, round(score, 9) DESC, other_dataset)
