WITH e AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
p AS (SELECT CAST(fold AS INTEGER) AS fold, count(*) AS rows, count_if(target = 1) AS positives, count_if(target = 0) AS negatives
      FROM fold_assignments GROUP BY 1),
a AS (SELECT coalesce(e.fold, p.fold) AS fold, coalesce(rows, 0) AS rows, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives
      FROM e FULL OUTER JOIN p ON e.fold = p.fold),
f AS (SELECT count(*) AS table_rows, count(DISTINCT row_index) AS distinct_row_index FROM fold_assignments),
n AS (SELECT count(*) AS n FROM survey_train),
s AS (SELECT count_if(fold BETWEEN 0 AND 4 AND rows > 0) = 5 AND count_if(fold NOT BETWEEN 0 AND 4 AND rows > 0) = 0
        AND count_if(fold BETWEEN 0 AND 4 AND (positives = 0 OR negatives = 0)) = 0 AS ok FROM a)
SELECT a.fold, a.rows, a.positives, a.negatives, f.table_rows, f.distinct_row_index, n.n,
  (f.table_rows = f.distinct_row_index AND f.table_rows = n.n AND s.ok) AS passed
FROM a, f, n, s ORDER BY a.fold
