SELECT coalesce(customer_region, 'Unknown') AS customer_region,
       count(*) FILTER (customer_segment = 'Premium') AS premium_transactions,
       count(*) FILTER (customer_segment = 'Standard') AS standard_transactions,
       count(DISTINCT customer_id) FILTER (customer_segment = 'Premium') AS premium_customers,
       count(DISTINCT customer_id) FILTER (customer_segment = 'Standard') AS standard_customers,
       avg(income_annual_usd) FILTER (customer_segment = 'Premium') AS premium_avg_income,
       avg(income_annual_usd) FILTER (customer_segment = 'Standard') AS standard_avg_income,
       premium_avg_income - standard_avg_income AS income_gap
FROM {{distinct_transactions}}
WHERE customer_segment IN ('Premium', 'Standard')
GROUP BY 1
