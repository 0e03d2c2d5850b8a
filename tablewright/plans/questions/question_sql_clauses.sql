WITH translated AS (
    SELECT *, explicit_columns || predicted_columns AS chosen FROM {{question_to_sql}}
), typed AS (
    SELECT question_id,
           list(column_name ORDER BY place) FILTER (stype = 'categorical') AS categorical,
           list(column_name ORDER BY place) FILTER (stype = 'numerical') AS numerical,
           list(column_name ORDER BY place) FILTER (is_dimension) AS dimensions,
           arg_min(column_name, place) FILTER (is_metric) AS metric
    FROM (SELECT *, unnest(chosen) AS column_name, generate_subscripts(chosen, 1) AS place FROM translated)
    JOIN column_catalog USING (dataset_name, column_name)
    LEFT JOIN {{question_explicit_columns}} USING (question_id, column_name)
    GROUP BY 1
), dated AS (
    SELECT dataset_name, first(column_name ORDER BY ordinal, column_name) AS time_column
    FROM column_catalog
    WHERE stype = 'timestamp'
    GROUP BY 1
), decided AS (
    SELECT *,
           coalesce(CASE intent WHEN 'aggregation' THEN categorical WHEN 'comparison' THEN dimensions END, [])
               AS group_by,
           intent = 'aggregation' OR len(group_by) > 0 AS aggregates,
           if(aggregates, group_by, chosen) AS plain,
           if(aggregates, coalesce(numerical, []), []) AS measure_columns,
           CASE WHEN contains(text, 'last year') THEN -1 WHEN contains(text, 'this year') THEN 0 END AS shift,
           CASE WHEN intent <> 'ranking' OR metric IS NULL THEN NULL
                WHEN regexp_matches(text, 'highest|top') THEN 'DESC'
                WHEN regexp_matches(text, 'lowest|bottom') THEN 'ASC' END AS order_direction
    FROM translated
    JOIN {{question_texts}} USING (question_id, dataset_name)
    LEFT JOIN typed USING (question_id)
    LEFT JOIN dated USING (dataset_name)
)
SELECT question_id, if(len(plain) + len(measure_columns) = 0, ['*'], plain) AS select_columns, measure_columns,
       group_by, if(shift IS NULL, NULL, time_column) AS year_column,
       if(time_column IS NULL, NULL, shift) AS year_offset,
       if(order_direction IS NULL, NULL, metric) AS order_column, order_direction
FROM decided
