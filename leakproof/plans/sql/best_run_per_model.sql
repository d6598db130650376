WITH l AS (SELECT * REPLACE (CASE WHEN regexp_full_match(trim(full_oof_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(full_oof_auc) AS DOUBLE) END AS full_oof_auc, CASE WHEN regexp_full_match(trim(mean_fold_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(mean_fold_auc) AS DOUBLE) END AS mean_fold_auc, CASE WHEN regexp_full_match(trim(std_fold_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(std_fold_auc) AS DOUBLE) END AS std_fold_auc, CASE WHEN regexp_full_match(trim(training_seconds), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(training_seconds) AS DOUBLE) END AS training_seconds, CASE WHEN regexp_full_match(trim(fold_0_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_0_auc) AS DOUBLE) END AS fold_0_auc, CASE WHEN regexp_full_match(trim(fold_1_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_1_auc) AS DOUBLE) END AS fold_1_auc, CASE WHEN regexp_full_match(trim(fold_2_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_2_auc) AS DOUBLE) END AS fold_2_auc, CASE WHEN regexp_full_match(trim(fold_3_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_3_auc) AS DOUBLE) END AS fold_3_auc, CASE WHEN regexp_full_match(trim(fold_4_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fold_4_auc) AS DOUBLE) END AS fold_4_auc) FROM experiment_ledger),
latest AS (SELECT * FROM l WHERE status = 'COMPLETE' QUALIFY row_number() OVER (PARTITION BY model, feature_version ORDER BY "timestamp" DESC, experiment_id DESC) = 1)
SELECT model, experiment_id, feature_version, full_oof_auc, std_fold_auc FROM latest
WHERE model IN ('lightgbm', 'catboost', 'xgboost', 'logistic')
QUALIFY row_number() OVER (PARTITION BY model ORDER BY full_oof_auc DESC NULLS LAST, std_fold_auc ASC NULLS LAST, experiment_id) = 1
ORDER BY model
