WITH shifted AS (
    SELECT *, [exp(o - peak) FOR o IN outputs] AS powers, if(x < -700, 0, 1 / (1 + exp(-x))) AS chance
    FROM {{sound_outputs}}
)
SELECT output_id, task_type, predicted AS predicted_class,
       CASE task_type WHEN 'binary' THEN if(chance < 1e-300, 0, chance)
                      WHEN 'categorical' THEN 1 / list_sum(powers) END AS probability,
       CASE WHEN task_type = 'categorical'
            THEN [if(p / list_sum(powers) < 1e-300, 0, p / list_sum(powers)) FOR p IN powers]
       END AS class_probabilities,
       if(task_type = 'regression', x, NULL) AS predicted_value
FROM shifted
