-- States ranked by descending casualties, ties sharing a rank.
WITH t AS (
  SELECT state, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
  GROUP BY state
)
SELECT state, casualties, CAST(rank() OVER (ORDER BY casualties DESC) AS INTEGER) AS rank FROM t
