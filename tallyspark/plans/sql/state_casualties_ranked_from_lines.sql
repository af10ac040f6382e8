-- State totals from feed lines, ranked, equal totals collapsed to the greatest state.
WITH p AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM incident_lines
), q AS (
  SELECT file_name, line_no, value, f, len(f) AS nf, f[2] AS date, f[3] AS state,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS killed,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS injured
  FROM p
), v AS (SELECT * FROM q WHERE nf >= 7 AND killed IS NOT NULL AND injured IS NOT NULL), t AS (SELECT state, CAST(sum(CAST(killed AS BIGINT) + injured) AS BIGINT) AS casualties FROM v GROUP BY 1),
c AS (SELECT casualties, max(state) AS state FROM t GROUP BY casualties)
SELECT state, casualties, CAST(row_number() OVER (ORDER BY casualties DESC) AS INTEGER) AS rank FROM c
