WITH n AS (SELECT count(*) AS n FROM survey_train),
w AS (SELECT least(1000, greatest(50, n // 100)) AS w, n FROM n),
t AS (SELECT row_number() OVER () AS fp, id, addicted_label FROM survey_train),
o AS (SELECT row_number() OVER (ORDER BY id, fp) - 1 AS pos, addicted_label AS y FROM t),
s AS (SELECT pos, sum(y) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM o),
r AS (SELECT a.pos, (a.cum - coalesce(b.cum, 0)) / (SELECT w FROM w) AS rate FROM s a LEFT JOIN s b ON b.pos = a.pos - (SELECT w FROM w)
      WHERE a.pos >= (SELECT w FROM w) - 1)
SELECT CAST((SELECT w FROM w) AS INTEGER) AS "window", min(rate) AS rate_min, max(rate) AS rate_max FROM r
