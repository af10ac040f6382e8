-- Reports and casualties per weekday, real yyyy-MM-dd dates only.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
)
SELECT dayname(day) AS weekday, count(*) AS reports, CAST(sum(c) AS BIGINT) AS casualties
FROM d WHERE day IS NOT NULL GROUP BY 1
