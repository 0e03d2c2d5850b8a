SELECT column_name, count(amount) AS value_count, count(*) - count(amount) AS null_count,
       avg(amount) AS mean_value, stddev_pop(amount) AS std_value, min(amount) AS min_value,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
       max(amount) AS max_value
FROM {{stored_cells}}
WHERE table_name = 'census_people' AND starts_with(column_name, 'n_feature')
GROUP BY column_name
