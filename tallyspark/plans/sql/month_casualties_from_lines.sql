-- Casualties per calendar month from valid incident feed lines.
WITH p AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM incident_lines
), q AS (
  SELECT file_name, line_no, value, f, len(f) AS nf, f[2] AS date, f[3] AS state,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS killed,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS injured
  FROM p
), v AS (SELECT * FROM q WHERE nf >= 7 AND killed IS NOT NULL AND injured IS NOT NULL), m AS (SELECT string_split(regexp_replace(date, '-+$', ''), '-')[2] AS month, killed, injured FROM v)
SELECT month, CAST(sum(CAST(killed AS BIGINT) + injured) AS BIGINT) AS casualties
FROM m WHERE month IS NOT NULL GROUP BY 1
