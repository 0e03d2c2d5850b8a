WITH pairs AS (
    SELECT coalesce(customer_segment, 'Unknown') AS customer_segment,
           customer_age_years AS age, income_annual_usd AS income
    FROM {{distinct_transactions}}
    WHERE customer_age_years BETWEEN 16 AND 100 AND income_annual_usd BETWEEN 0 AND 10000000
)
SELECT customer_segment, count(*) AS pair_count,
       if(min(age) < max(age) AND min(income) < max(income), corr(income, age), NULL) AS correlation,
       if(min(age) < max(age), regr_slope(income, age), NULL) AS slope,
       if(min(age) < max(age), regr_intercept(income, age), NULL) AS intercept,
       correlation * correlation AS r_squared
FROM pairs
GROUP BY 1
