-- Incidents and casualties per state, each incident once through its latest report.
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
)
SELECT state, count(*) AS incidents, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
FROM l
WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
GROUP BY state
