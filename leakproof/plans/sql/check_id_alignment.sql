WITH a AS (SELECT row_number() OVER () AS p, id FROM survey_test),
b AS (SELECT row_number() OVER () AS p, id FROM submission_template),
j AS (SELECT a.p AS ap, b.p AS bp, a.id AS ai, b.id AS bi FROM a FULL OUTER JOIN b ON a.p = b.p)
SELECT count(ap) AS test_rows, count(bp) AS template_rows,
  count_if(ap IS NOT NULL AND bp IS NOT NULL AND ai IS DISTINCT FROM bi) AS mismatched,
  count_if(ap IS NULL OR bp IS NULL) AS unmatched,
  count(ap) = count(bp) AND count_if(ap IS NOT NULL AND bp IS NOT NULL AND ai IS DISTINCT FROM bi) = 0 AND count_if(ap IS NULL OR bp IS NULL) = 0 AS aligned
FROM j
