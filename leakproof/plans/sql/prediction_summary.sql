WITH o AS (SELECT experiment_id, count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan'))) = 0 AS ok, min(prediction) AS mn, max(prediction) AS mx, avg(prediction) AS av FROM oof_predictions GROUP BY 1),
t AS (SELECT experiment_id, count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan'))) = 0 AS ok, min(prediction) AS mn, max(prediction) AS mx, avg(prediction) AS av FROM test_predictions GROUP BY 1)
SELECT coalesce(o.experiment_id, t.experiment_id) AS experiment_id,
  CASE WHEN o.ok THEN o.mn END AS prediction_min, CASE WHEN o.ok THEN o.mx END AS prediction_max, CASE WHEN o.ok THEN o.av END AS prediction_mean,
  CASE WHEN t.ok THEN t.mn END AS test_prediction_min, CASE WHEN t.ok THEN t.mx END AS test_prediction_max, CASE WHEN t.ok THEN t.av END AS test_prediction_mean
FROM o FULL OUTER JOIN t ON o.experiment_id = t.experiment_id ORDER BY 1
