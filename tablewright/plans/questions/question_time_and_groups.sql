WITH spaced AS (
    SELECT *, regexp_replace(text, '[\s\v\pZ\x1c-\x1f\x85]+', ' ', 'g') AS plain FROM {{question_texts}}
)
SELECT question_id,
       [phrase FOR phrase IN [
           'today', 'yesterday', 'last week', 'this month', 'this year', 'daily', 'weekly', 'monthly', 'yearly',
           'over time', 'january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
           'october', 'november', 'december', 'q1', 'q2', 'q3', 'q4', 'quarter'
       ] IF contains(text, phrase)] AS time_phrases,
       flatten(
           [list_select(split(m, ' '), [1, 3]) FOR m IN regexp_extract_all(plain, '[\pL\pN_]+ vs [\pL\pN_]+')]
           || [list_select(split(m, ' '), [1, 3]) FOR m IN regexp_extract_all(plain, '[\pL\pN_]+ versus [\pL\pN_]+')]
           || [list_select(split(m, ' '), [2, 4])
               FOR m IN regexp_extract_all(plain, 'compare [\pL\pN_]+ and [\pL\pN_]+')]
           || [list_select(split(m, ' '), [1, 4])
               FOR m IN regexp_extract_all(plain, '[\pL\pN_]+ compared to [\pL\pN_]+')]
       ) AS compared_groups
FROM spaced
