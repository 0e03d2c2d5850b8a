WITH labels AS (
    SELECT 'tags' AS column_name, 'multicategorical' AS stype, tags AS items FROM legacy_customers
    UNION ALL
    SELECT 'memo', 'text_tokenized', regexp_extract_all(memo, '[^ \t\n\v\f\r]+') FROM customer_transactions
), numbers AS (
    SELECT 'bal_hist' AS column_name, 'sequence_numerical' AS stype, bal_hist AS items FROM legacy_customers
    UNION ALL
    SELECT 'embedding', 'text_embedded', embedding::DOUBLE[] FROM embeddings
), lengths AS (
    SELECT column_name, stype, count(*) FILTER (size IS NULL) AS null_rows, count(*) FILTER (size = 0) AS empty_rows,
           max(size)::INT AS max_length
    FROM (SELECT column_name, stype, len(items) AS size FROM labels
          UNION ALL
          SELECT column_name, stype, len(items) FROM numbers)
    GROUP BY ALL
), elements AS (
    SELECT column_name, count(item) AS usable, count(DISTINCT item) AS distinct_count
    FROM (SELECT column_name, unnest(items) AS item FROM labels)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, count(*) AS usable, avg(item) AS mean_value, stddev_pop(item) AS std_value
    FROM (SELECT column_name, unnest(items) AS item FROM numbers)
    WHERE isfinite(item)
    GROUP BY ALL
)
SELECT lengths.*, coalesce(usable, 0) AS element_count,
       if(column_name IN ('tags', 'memo'), coalesce(distinct_count, 0), NULL) AS distinct_count, mean_value, std_value
FROM lengths
LEFT JOIN elements USING (column_name)
