-- Incidents with four or more casualties per year (latest reports, real dates).
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
), d AS (
  SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day, n_killed, n_injured
  FROM l WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
)
SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS incidents,
       CAST(sum(n_killed) AS BIGINT) AS killed, CAST(sum(n_injured) AS BIGINT) AS injured
FROM d WHERE day IS NOT NULL AND CAST(n_killed AS BIGINT) + n_injured >= 4
GROUP BY 1
