WITH monthly AS (
    SELECT coalesce(customer_segment, 'Unknown') AS customer_segment,
           date_trunc('month', utc_time)::DATE AS month_start,
           count(*) AS transaction_count,
           avg(income_annual_usd) AS avg_income,
           sum(transaction_amount_usd)::DOUBLE AS revenue
    FROM {{distinct_transactions}}
    WHERE utc_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*, own.avg_income / nullif(earlier.avg_income, 0) - 1 AS income_growth
FROM monthly own
LEFT JOIN monthly earlier
       ON earlier.customer_segment = own.customer_segment
      AND earlier.month_start = own.month_start - INTERVAL 1 MONTH
