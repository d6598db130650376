SELECT count(*) AS rows, count_if(addicted_label IS NULL) AS null_target, 0 AS non_numeric,
  count(DISTINCT addicted_label) AS distinct_values,
  count_if(addicted_label IS NOT NULL AND addicted_label NOT IN (0, 1)) AS bad_values,
  count_if(addicted_label IS NULL) = 0 AND count_if(addicted_label IS NOT NULL AND addicted_label NOT IN (0, 1)) = 0
    AND count_if(addicted_label = 0) > 0 AND count_if(addicted_label = 1) > 0 AS passed
FROM survey_train
