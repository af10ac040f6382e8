-- The five incidents with most casualties per state (latest reports), ties kept.
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
), r AS (
  SELECT state, incident_id, incident_date, CAST(n_killed AS BIGINT) + n_injured AS casualties
  FROM l WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
), k AS (
  SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY casualties DESC) AS INTEGER) AS rank FROM r
)
SELECT state, incident_id, incident_date, casualties, rank FROM k WHERE rank <= 5
