SELECT DISTINCT *, outputs[1] AS x, list_max(outputs) AS peak,
       CASE task_type WHEN 'binary' THEN (x > 0)::INT
                      WHEN 'categorical' THEN list_position(outputs, peak) - 1 END AS predicted
FROM model_outputs
WHERE len(outputs) > 0 AND len([o FOR o IN outputs IF isfinite(o)]) = len(outputs)
  AND task_type IN ('binary', 'regression', 'categorical')
