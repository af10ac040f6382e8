-- Each state's percentage of all casualties, rounded in double arithmetic.
WITH t AS (
  SELECT state, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
  GROUP BY state
), s AS (SELECT CAST(sum(casualties) AS DOUBLE) AS total FROM t)
SELECT state, casualties, floor(CAST(casualties AS DOUBLE) / total * 100 * 100 + 0.5) / 100 AS pct
FROM t, s
WHERE total <> 0
