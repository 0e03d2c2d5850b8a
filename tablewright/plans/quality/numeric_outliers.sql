-- In cents, quartiles and fences are exact in double precision.
WITH cells AS (
    SELECT transaction_id,
           unnest(['customer_age_years', 'income_annual_usd', 'transaction_amount_usd']) AS column_name,
           (100 * unnest([customer_age_years, income_annual_usd, transaction_amount_usd]))::DOUBLE AS cents
    FROM {{distinct_transactions}}
), fences AS (
    SELECT column_name, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells
    GROUP BY 1
)
SELECT transaction_id, column_name, cents / 100 AS observed, low / 100 AS lower_fence, high / 100 AS upper_fence,
       if(cents < low, low, high) / 100 AS capped
FROM cells
JOIN fences USING (column_name)
WHERE cents < low OR cents > high
