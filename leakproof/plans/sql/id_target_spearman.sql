WITH r AS (SELECT CAST(rank() OVER (ORDER BY id) AS DOUBLE) + (count(*) OVER (PARTITION BY id) - 1) / 2.0 AS rx,
  CAST(rank() OVER (ORDER BY addicted_label) AS DOUBLE) + (count(*) OVER (PARTITION BY addicted_label) - 1) / 2.0 AS ry FROM survey_train)
SELECT CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman FROM r
