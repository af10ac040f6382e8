-- States ranked by descending casualties, equal totals collapsed to the greatest state.
WITH t AS (
  SELECT state, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
  GROUP BY state
), c AS (SELECT casualties, max(state) AS state FROM t GROUP BY casualties)
SELECT state, casualties, CAST(row_number() OVER (ORDER BY casualties DESC) AS INTEGER) AS rank FROM c
