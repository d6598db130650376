WITH t AS (SELECT row_number() OVER () - 1 AS row_index, id, addicted_label FROM survey_train),
j AS (SELECT t.row_index AS tr, f.row_index AS fr, t.id AS ti, f.id AS fi, t.addicted_label AS ty, f.target AS fy
      FROM t FULL OUTER JOIN fold_assignments f ON t.row_index = f.row_index)
SELECT count(tr) AS train_rows, count(fr) AS fold_rows,
  count_if(tr IS NOT NULL AND fr IS NOT NULL AND ti IS DISTINCT FROM fi) AS id_mismatch,
  count_if(tr IS NOT NULL AND fr IS NOT NULL AND CAST(ty AS INTEGER) IS DISTINCT FROM CAST(fy AS INTEGER)) AS target_mismatch,
  count_if(tr IS NULL OR fr IS NULL) AS unmatched,
  (count_if(tr IS NOT NULL AND fr IS NOT NULL AND ti IS DISTINCT FROM fi) + count_if(tr IS NOT NULL AND fr IS NOT NULL AND CAST(ty AS INTEGER) IS DISTINCT FROM CAST(fy AS INTEGER)) + count_if(tr IS NULL OR fr IS NULL)) > 0 AS stale
FROM j
