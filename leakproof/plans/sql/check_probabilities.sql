SELECT experiment_id, count(*) AS rows, count_if(prediction IS NULL) AS null_count, count_if((isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan'))) AS nan_count,
  count_if(abs(prediction) = 'inf'::DOUBLE) AS infinite_count,
  count_if(NOT (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) AND abs(prediction) != 'inf'::DOUBLE AND (prediction < 0 OR prediction > 1)) AS out_of_range,
  count(*) = (SELECT count(*) FROM survey_train) AND count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1) = 0 AS valid
FROM oof_predictions GROUP BY 1 ORDER BY 1
