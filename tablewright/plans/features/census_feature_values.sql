-- Each person's value of each numeric and one-hot feature, as it is and with null taking the mean.
WITH cells AS {{census_cells}}, features AS (
    SELECT person_id, column_name AS feature_name, false AS is_indicator, amount AS stored
    FROM cells
    WHERE starts_with(column_name, 'n_feature')
    UNION ALL
    SELECT person_id, column_name || '_' || category, true, (cell IS NOT DISTINCT FROM category)::DOUBLE
    FROM cells
    JOIN (SELECT DISTINCT column_name, cell AS category FROM cells WHERE cell IS NOT NULL) USING (column_name)
    WHERE starts_with(column_name, 'c_feature')
)
SELECT *, coalesce(stored, avg(stored) OVER (PARTITION BY feature_name), 0) AS filled FROM features
