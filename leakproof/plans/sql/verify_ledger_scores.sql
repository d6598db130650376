WITH bad AS (SELECT DISTINCT experiment_id FROM oof_predictions WHERE prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1),
g AS (SELECT experiment_id, CAST(fold AS INTEGER) AS scope, target, prediction FROM oof_predictions WHERE experiment_id NOT IN (SELECT experiment_id FROM bad)
      UNION ALL SELECT experiment_id, -1, target, prediction FROM oof_predictions WHERE experiment_id NOT IN (SELECT experiment_id FROM bad)),
a AS (SELECT experiment_id, scope, sum(CASE WHEN target = 1 THEN nneg_below + neg_eq / 2.0 END) / (sum(target = 1) * sum(target = 0)) AS auc FROM (
  SELECT experiment_id, scope, target, prediction,
    count_if(target = 0) OVER (PARTITION BY experiment_id, scope ORDER BY prediction RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count_if(target = 0) OVER (PARTITION BY experiment_id, scope, prediction) AS nneg_below,
    count_if(target = 0) OVER (PARTITION BY experiment_id, scope, prediction) AS neg_eq
  FROM g) GROUP BY experiment_id, scope),
l AS (SELECT * REPLACE (CASE WHEN regexp_full_match(trim(full_oof_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(full_oof_auc) AS DOUBLE) END AS full_oof_auc, CASE WHEN regexp_full_match(trim(mean_fold_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(mean_fold_auc) AS DOUBLE) END AS mean_fold_auc, CASE WHEN regexp_full_match(trim(std_fold_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(std_fold_auc) AS DOUBLE) END AS std_fold_auc, CASE WHEN regexp_full_match(trim(training_seconds), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(training_seconds) AS DOUBLE) END AS training_seconds, CASE WHEN regexp_full_match(trim(fold_0_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_0_auc) AS DOUBLE) END AS fold_0_auc, CASE WHEN regexp_full_match(trim(fold_1_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_1_auc) AS DOUBLE) END AS fold_1_auc, CASE WHEN regexp_full_match(trim(fold_2_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_2_auc) AS DOUBLE) END AS fold_2_auc, CASE WHEN regexp_full_match(trim(fold_3_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_3_auc) AS DOUBLE) END AS fold_3_auc, CASE WHEN regexp_full_match(trim(fold_4_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_4_auc) AS DOUBLE) END AS fold_4_auc) FROM experiment_ledger),
r AS (SELECT DISTINCT experiment_id FROM oof_predictions),
j AS (SELECT r.experiment_id, l.full_oof_auc AS recorded_auc, (SELECT auc FROM a WHERE a.experiment_id = r.experiment_id AND scope = -1) AS recomputed_auc,
  (SELECT max(abs(CASE a.scope WHEN 0 THEN l.fold_0_auc WHEN 1 THEN l.fold_1_auc WHEN 2 THEN l.fold_2_auc WHEN 3 THEN l.fold_3_auc WHEN 4 THEN l.fold_4_auc END - a.auc))
     FROM a WHERE a.experiment_id = r.experiment_id AND a.scope >= 0) AS worst_fold_gap
  FROM r LEFT JOIN l ON l.experiment_id = r.experiment_id)
SELECT experiment_id, recorded_auc, recomputed_auc, worst_fold_gap,
  coalesce(recorded_auc IS NOT NULL AND recomputed_auc IS NOT NULL AND abs(recorded_auc - recomputed_auc) <= 1e-9 AND coalesce(worst_fold_gap <= 1e-9, TRUE), FALSE) AS matches
FROM j ORDER BY 1
