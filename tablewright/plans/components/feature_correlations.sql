WITH features AS {{census_feature_values}}, pairs AS (
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, covar_pop(a.filled, b.filled) AS together,
           together / nullif(stddev_pop(a.filled) * stddev_pop(b.filled), 0) AS pearson
    FROM features a
    JOIN features b USING (person_id)
    WHERE a.feature_name <= b.feature_name
    GROUP BY 1, 2
)
SELECT feature_a, feature_b, if(abs(pearson) >= 1e-12, together, 0) AS covariance,
       if(abs(pearson) < 1e-12, 0, pearson) AS correlation
FROM pairs
