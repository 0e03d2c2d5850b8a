WITH cells AS (
    SELECT coalesce(customer_region, 'Unknown') AS customer_region,
           coalesce(product_category, 'Unknown') AS product_category,
           count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(transaction_amount_usd), 0) AS total
    FROM {{distinct_transactions}}
    GROUP BY 1, 2
)
SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
       transaction_count / sum(transaction_count) OVER own_region AS transaction_share,
       total::DOUBLE / nullif(sum(total) OVER own_region, 0)::DOUBLE AS revenue_share
FROM cells
WINDOW own_region AS (PARTITION BY customer_region)
