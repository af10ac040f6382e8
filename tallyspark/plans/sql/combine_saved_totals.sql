-- Measures summed over all saved runs of a kind, per label.
WITH p AS (
  SELECT run_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM total_lines
), v AS (
  SELECT run_name, line_no, f[1] AS label,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS measure,
         len(f) AS nf
  FROM p
), ok AS (SELECT * FROM v WHERE nf >= 2 AND measure IS NOT NULL)
SELECT split_part(run_name, '_', 1) AS kind, label, CAST(sum(measure) AS BIGINT) AS total,
       count(DISTINCT run_name) AS runs
FROM ok WHERE label <> 'total' GROUP BY 1, 2
