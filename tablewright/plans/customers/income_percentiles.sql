WITH incomes AS (
    SELECT cust_id, coalesce(ccy, 'Unknown') AS market, var_2::DECIMAL(24, 2) * fx AS income FROM legacy_customers
)
SELECT cust_id, market, income::DOUBLE AS income_usd,
       100 * percent_rank() OVER (ORDER BY income) AS overall_percentile,
       100 * percent_rank() OVER (PARTITION BY market ORDER BY income) AS market_income_percentile
FROM incomes
WHERE income IS NOT NULL
UNION ALL
SELECT cust_id, market, NULL, NULL, NULL FROM incomes WHERE income IS NULL
