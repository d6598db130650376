WITH t AS (SELECT row_number() OVER () - 1 AS row_index, id, addicted_label FROM survey_train)
SELECT t.row_index, t.id, t.addicted_label, CASE WHEN f.fold = 0 THEN 'validation' ELSE 'train' END AS role
FROM t JOIN fold_assignments f ON f.row_index = t.row_index ORDER BY t.row_index
