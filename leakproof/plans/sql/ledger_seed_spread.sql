WITH runs AS (
  SELECT model, feature_version, seed,
    CASE WHEN regexp_full_match(trim(full_oof_auc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(full_oof_auc) AS DOUBLE) END AS auc
  FROM experiment_ledger WHERE status = 'COMPLETE' AND starts_with(experiment_id, 'SW')),
seeds AS (
  SELECT model, feature_version, seed, count(*) AS n, avg(auc) AS auc
  FROM runs WHERE auc IS NOT NULL AND seed IS NOT NULL GROUP BY ALL)
SELECT model, feature_version, CAST(sum(n) AS BIGINT) AS runs, count(*) AS seeds, min(auc) AS min_auc, max(auc) AS max_auc,
  avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc, max(auc) - min(auc) AS spread
FROM seeds GROUP BY ALL
