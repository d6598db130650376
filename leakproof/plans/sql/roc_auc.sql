WITH v AS (SELECT experiment_id, count(*) AS rows,
    count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1) = 0 AS valid
  FROM oof_predictions GROUP BY 1),
a AS (SELECT experiment_id, sum(CASE WHEN target = 1 THEN nneg_below + neg_eq / 2.0 END) / (sum(target = 1) * sum(target = 0)) AS auc FROM (
  SELECT experiment_id, target, prediction,
    count_if(target = 0) OVER (PARTITION BY experiment_id ORDER BY prediction RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count_if(target = 0) OVER (PARTITION BY experiment_id, prediction) AS nneg_below,
    count_if(target = 0) OVER (PARTITION BY experiment_id, prediction) AS neg_eq
  FROM oof_predictions WHERE experiment_id IN (SELECT experiment_id FROM v WHERE valid)) GROUP BY experiment_id)
SELECT v.experiment_id, v.rows, v.valid, a.auc FROM v LEFT JOIN a ON a.experiment_id = v.experiment_id ORDER BY 1
