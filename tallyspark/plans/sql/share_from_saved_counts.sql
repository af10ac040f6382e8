-- Each saved label's share of its run's total line, equal counts collapsed.
WITH p AS (
  SELECT run_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM total_lines
), v AS (
  SELECT run_name, line_no, f[1] AS label,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS measure,
         len(f) AS nf
  FROM p
), ok AS (SELECT * FROM v WHERE nf >= 2 AND measure IS NOT NULL), t AS (
  SELECT run_name, arg_max(measure, line_no) AS total FROM ok WHERE label = 'total' GROUP BY run_name
), c AS (SELECT run_name, measure AS n, max(label) AS label FROM ok WHERE label <> 'total' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_name ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT r.run_name, r.label, r.n, floor(CAST(r.n AS DOUBLE) / t.total * 100 * 100 + 0.5) / 100 AS pct, r.rank
FROM r JOIN t ON r.run_name = t.run_name
WHERE t.total <> 0
