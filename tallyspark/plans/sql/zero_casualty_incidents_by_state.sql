-- Incidents per state and those with no one killed or injured (latest reports).
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
)
SELECT state, count(*) AS incidents,
       count(*) FILTER (WHERE n_killed = 0 AND n_injured = 0) AS zero_casualty
FROM l WHERE state IS NOT NULL GROUP BY state
