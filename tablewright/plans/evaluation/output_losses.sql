SELECT *,
       CASE task_type
           WHEN 'binary' THEN greatest(x, 0) - x * y_true + ln(1 + exp(-abs(x)))
           WHEN 'regression' THEN pow(x - y_true, 2)
           ELSE peak - outputs[try_cast(y_true AS INT) + 1] + ln(list_sum([exp(o - peak) FOR o IN outputs]))
       END AS row_loss
FROM {{sound_outputs}}
WHERE CASE task_type
          WHEN 'binary' THEN y_true IN (0, 1)
          WHEN 'regression' THEN isfinite(y_true)
          ELSE y_true = floor(y_true) AND y_true >= 0 AND y_true < len(outputs)
      END
