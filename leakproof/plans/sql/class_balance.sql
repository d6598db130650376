SELECT addicted_label AS target, count(*) AS count, count(*) / (SELECT count(*) FROM survey_train) AS rate,
  (SELECT count(DISTINCT addicted_label) FROM survey_train) AS class_count,
  (SELECT count_if(addicted_label IS NULL) FROM survey_train) AS missing_target
FROM survey_train WHERE addicted_label IS NOT NULL GROUP BY 1 ORDER BY 1
