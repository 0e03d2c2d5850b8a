-- Components and link counts from the cosine of all pairs. The index may miss a pair close to the threshold.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT a.number, b.number AS partner
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.number != b.number AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reach AS (
    SELECT number, vec_id AS reached FROM numbered
    UNION
    SELECT links.partner, reached FROM reach JOIN links USING (number)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered
JOIN (SELECT number, min(reached) AS component_id FROM reach GROUP BY number) USING (number)
LEFT JOIN (SELECT number, count(*) AS n_links FROM links GROUP BY number) USING (number)
