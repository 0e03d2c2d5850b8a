WITH halves AS (
    SELECT year(utc_time)::INT AS calendar_year,
           coalesce(product_category, 'Unknown') AS product_category,
           count(*) FILTER (month(utc_time) <= 3) AS q1_transactions,
           count(*) FILTER (month(utc_time) > 3) AS q2_transactions,
           coalesce(sum(transaction_amount_usd) FILTER (month(utc_time) <= 3), 0) AS q1,
           coalesce(sum(transaction_amount_usd) FILTER (month(utc_time) > 3), 0) AS q2
    FROM {{distinct_transactions}}
    WHERE month(utc_time) <= 6
    GROUP BY 1, 2
)
SELECT * EXCLUDE (q1, q2), q1::DOUBLE AS q1_revenue, q2::DOUBLE AS q2_revenue,
       (q2 - q1)::DOUBLE AS revenue_change,
       100 * (q2 - q1)::DOUBLE / nullif(abs(q1), 0)::DOUBLE AS change_percent
FROM halves
