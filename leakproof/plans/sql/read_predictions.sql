WITH n AS (SELECT count(*) AS n FROM survey_test)
SELECT experiment_id, count(*) AS rows, count(DISTINCT row_index) AS distinct_row_index, min(row_index) AS min_row_index, max(row_index) AS max_row_index,
  count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1) AS invalid,
  count(*) = any_value(n.n) AND count(DISTINCT row_index) = any_value(n.n) AND min(row_index) = 0 AND max(row_index) = any_value(n.n) - 1
    AND count_if(prediction IS NULL OR (isnan(prediction) OR CAST(prediction AS VARCHAR) IN ('nan', '-nan')) OR abs(prediction) = 'inf'::DOUBLE OR prediction < 0 OR prediction > 1) = 0 AS valid
FROM test_predictions, n GROUP BY 1 ORDER BY 1
