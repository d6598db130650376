WITH bad AS (SELECT DISTINCT experiment_id FROM oof_predictions WHERE prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1),
g AS (SELECT experiment_id, CAST(fold AS INTEGER) AS scope, target, prediction FROM oof_predictions WHERE experiment_id NOT IN (SELECT experiment_id FROM bad)
      UNION ALL SELECT experiment_id, -1, target, prediction FROM oof_predictions WHERE experiment_id NOT IN (SELECT experiment_id FROM bad)),
a AS (SELECT experiment_id, scope, sum(CASE WHEN target = 1 THEN nneg_below + neg_eq / 2.0 END) / (sum(target = 1) * sum(target = 0)) AS auc FROM (
  SELECT experiment_id, scope, target, prediction,
    count_if(target = 0) OVER (PARTITION BY experiment_id, scope ORDER BY prediction RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count_if(target = 0) OVER (PARTITION BY experiment_id, scope, prediction) AS nneg_below,
    count_if(target = 0) OVER (PARTITION BY experiment_id, scope, prediction) AS neg_eq
  FROM g) GROUP BY experiment_id, scope),
w AS (SELECT experiment_id, max(CASE WHEN scope = 0 THEN auc END) AS fold_0_auc, max(CASE WHEN scope = 1 THEN auc END) AS fold_1_auc,
  max(CASE WHEN scope = 2 THEN auc END) AS fold_2_auc, max(CASE WHEN scope = 3 THEN auc END) AS fold_3_auc,
  max(CASE WHEN scope = 4 THEN auc END) AS fold_4_auc, max(CASE WHEN scope = -1 THEN auc END) AS full_oof_auc FROM a GROUP BY 1),
r AS (SELECT DISTINCT experiment_id FROM oof_predictions)
SELECT r.experiment_id, fold_0_auc, fold_1_auc, fold_2_auc, fold_3_auc, fold_4_auc,
  (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5 AS mean_fold_auc,
  sqrt(((fold_0_auc - (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5) ^ 2
      + (fold_1_auc - (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5) ^ 2
      + (fold_2_auc - (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5) ^ 2
      + (fold_3_auc - (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5) ^ 2
      + (fold_4_auc - (fold_0_auc + fold_1_auc + fold_2_auc + fold_3_auc + fold_4_auc) / 5) ^ 2) / 5) AS std_fold_auc,
  full_oof_auc
FROM r LEFT JOIN w ON w.experiment_id = r.experiment_id ORDER BY 1
