WITH totals AS (
    SELECT if(year(utc_time) = 2024, 'last_year', 'this_year') AS period, customer_id,
           sum(transaction_amount_usd) AS revenue, count(*) AS transaction_count
    FROM {{distinct_transactions}}
    WHERE year(utc_time) IN (2024, 2025) AND customer_id IS NOT NULL AND transaction_amount_usd IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, 'highest' AS direction,
           row_number() OVER (PARTITION BY period ORDER BY revenue DESC, customer_id) AS place
    FROM totals
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY period ORDER BY revenue, customer_id) FROM totals
)
SELECT period, direction, place::INT AS place, customer_id, revenue::DOUBLE AS revenue, transaction_count
FROM ranked
WHERE place <= 10
