WITH incomes AS (
    SELECT coalesce(customer_segment, 'Unknown') AS customer_segment, customer_id,
           avg(income_annual_usd) AS mean_income
    FROM {{distinct_transactions}}
    WHERE customer_id IS NOT NULL AND income_annual_usd IS NOT NULL
    GROUP BY 1, 2
), spread AS (
    SELECT *, avg(mean_income) OVER peers AS segment_mean, stddev_pop(mean_income) OVER peers AS segment_std
    FROM incomes
    WINDOW peers AS (PARTITION BY customer_segment)
)
SELECT *, (mean_income - segment_mean) / nullif(segment_std, 0) AS z_score,
       coalesce(round(abs(z_score), 9) > 3, false) AS is_unusual
FROM spread
