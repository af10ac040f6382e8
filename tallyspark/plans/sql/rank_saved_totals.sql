-- Each saved run's labels by descending measure, equal measures collapsed to the greatest label.
WITH p AS (
  SELECT run_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM total_lines
), v AS (
  SELECT run_name, line_no, f[1] AS label,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS measure,
         len(f) AS nf
  FROM p
), ok AS (SELECT * FROM v WHERE nf >= 2 AND measure IS NOT NULL), c AS (SELECT run_name, measure, max(label) AS label FROM ok GROUP BY 1, 2)
SELECT run_name, label, measure,
       CAST(row_number() OVER (PARTITION BY run_name ORDER BY measure DESC) AS INTEGER) AS rank
FROM c
