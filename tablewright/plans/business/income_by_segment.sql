SELECT coalesce(customer_segment, 'Unknown') AS customer_segment,
       count(*) AS transaction_count,
       avg(income_annual_usd) AS avg_income_annual_usd,
       sum(income_annual_usd)::BIGINT AS total_income_annual_usd,
       avg(customer_age_years) AS avg_customer_age_years,
       sum(customer_age_years)::BIGINT AS total_customer_age_years,
       avg(transaction_amount_usd) AS avg_transaction_amount_usd,
       sum(transaction_amount_usd)::DOUBLE AS total_transaction_amount_usd
FROM {{distinct_transactions}}
GROUP BY 1
