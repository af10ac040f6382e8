-- Incidents and casualties per casualty-size bucket (latest reports).
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
), c AS (
  SELECT CAST(n_killed AS BIGINT) + n_injured AS casualties FROM l
  WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
)
SELECT CASE WHEN casualties < 0 THEN 'negative'
            WHEN casualties <= 3 THEN CAST(casualties AS VARCHAR)
            WHEN casualties <= 9 THEN '4-9'
            WHEN casualties <= 99 THEN '10-99'
            ELSE '100+' END AS bucket,
       count(*) AS incidents, CAST(sum(casualties) AS BIGINT) AS casualties
FROM c GROUP BY 1
