-- Classes and link counts by exact Jaccard similarity of five-word shingles, for documents with distinct ids.
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, CASE WHEN len(words) = 0 THEN text ELSE array_to_string(words[place:place + 4], ' ') END AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM worded)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reach.doc_id, links.partner FROM reach JOIN links ON links.doc_id = reach.partner
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(partner) AS class_id FROM reach GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
