WITH t AS (SELECT row_number() OVER () - 1 AS row_index, id, addicted_label AS target FROM survey_train)
SELECT row_index, id,
  CAST((row_number() OVER (ORDER BY target, md5('42:' || CAST(id AS VARCHAR)), id, row_index) - 1) % 5 AS TINYINT) AS fold,
  target
FROM t ORDER BY row_index
