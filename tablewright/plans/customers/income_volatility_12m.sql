WITH monthly AS (
    SELECT customer_id, date_trunc('month', utc_time)::DATE AS month_start, avg(income_annual_usd) AS monthly_income
    FROM {{distinct_transactions}}
    WHERE customer_id IS NOT NULL AND utc_time IS NOT NULL AND income_annual_usd IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*, count(*)::INT AS months_observed, stddev_samp(seen.monthly_income) AS volatility_income_12m
FROM monthly own
JOIN monthly seen
  ON seen.customer_id = own.customer_id
 AND seen.month_start BETWEEN own.month_start - INTERVAL 11 MONTHS AND own.month_start
GROUP BY ALL
