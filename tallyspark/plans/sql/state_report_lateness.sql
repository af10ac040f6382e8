-- Reports, late reports and mean delay in hours per folded state.
WITH d AS (
  SELECT lower(trim(state)) AS state_key,
         CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         reported_at
  FROM incidents
  WHERE state IS NOT NULL AND trim(state) <> ''
), r AS (
  SELECT state_key, (epoch_us(reported_at) - epoch_us(CAST(day AS TIMESTAMP))) / 3600000000.0 AS delay
  FROM d WHERE day IS NOT NULL
)
SELECT state_key, count(*) AS reports, count(*) FILTER (WHERE delay > 720) AS late_reports,
       floor(CAST(count(*) FILTER (WHERE delay > 720) AS DOUBLE) / count(*) * 100 * 100 + 0.5) / 100 AS late_pct,
       avg(delay) AS mean_delay_hours
FROM r GROUP BY state_key
