-- The three states with most casualties per year, ties at the cut kept.
WITH t AS (
  SELECT split_part(incident_date, '-', 1) AS year, state,
         CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
  FROM incidents
  WHERE state IS NOT NULL AND incident_date IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY casualties DESC) AS INTEGER) AS rank FROM t
)
SELECT year, state, casualties, rank FROM r WHERE rank <= 3
