WITH members AS (
    SELECT unnest(['c_feature_5', 'c_feature_6']) AS attribute_name,
           unnest([coalesce(c_feature_5, 'Unknown'), coalesce(c_feature_6, 'Unknown')]) AS group_value, target_col
    FROM census_people
    WHERE target_col IN (0, 1)
), rates AS (
    SELECT attribute_name, group_value, count(*) AS people, sum(target_col)::BIGINT AS positives,
           avg(target_col) AS positive_rate, (SELECT avg(target_col) FROM members) AS overall_rate
    FROM members
    GROUP BY 1, 2
)
SELECT *, positive_rate - overall_rate AS rate_gap FROM rates
