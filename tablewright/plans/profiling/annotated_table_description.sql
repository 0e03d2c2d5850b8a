WITH entries AS (
    SELECT dataset_name, column_name, stype, coalesce(purpose, 'feature') AS purpose,
           row_number() OVER (PARTITION BY dataset_name ORDER BY ordinal, column_name) AS place
    FROM column_catalog
    WHERE dataset_name IN ('census_people', 'customer_transactions', 'legacy_customers')
), grouped AS (
    SELECT *, min(place) OVER (PARTITION BY dataset_name, purpose) AS opener FROM entries
), measured AS (
    SELECT table_name AS dataset_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
           min(amount) AS low, max(amount) AS high, count(DISTINCT cell) AS labels
    FROM {{stored_cells}}
    GROUP BY ALL
)
SELECT dataset_name, column_name, purpose,
       (row_number() OVER (PARTITION BY dataset_name ORDER BY opener, place))::INT AS "position",
       row_count, missing_count,
       if(stype = 'numerical', low, NULL) AS min_value,
       if(stype = 'numerical', high, NULL) AS max_value,
       if(stype = 'categorical', labels, NULL) AS unique_count
FROM grouped
LEFT JOIN measured USING (dataset_name, column_name)
