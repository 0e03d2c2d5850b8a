-- The unigram baseline of the language-model scores. DuckDB has no CRC-32, so it is computed bit by bit.
WITH id_bits AS (
    SELECT *, flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), checksums AS (
    SELECT *, xor(list_reduce([4294967295] || bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)), 4294967295) AS crc
    FROM id_bits
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, doc_id IS NOT NULL AND crc % 10 = 0 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM checksums
), tokens AS (
    SELECT number, doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM numbered
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1) / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY number, doc_id, held_out
