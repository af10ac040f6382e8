-- One cleaned row per incident from its latest report.
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
)
SELECT incident_id,
       CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(incident_date AS DATE) END AS incident_date,
       CASE WHEN trim(state) <> '' THEN lower(trim(state)) END AS state_key,
       city_or_county, n_killed, n_injured,
       CAST(n_killed AS BIGINT) + n_injured AS casualties,
       reported_at
FROM l
