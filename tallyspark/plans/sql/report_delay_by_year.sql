-- Report counts, late reports and mean delay in hours per incident year.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         reported_at
  FROM incidents
), r AS (
  SELECT CAST(year(day) AS INTEGER) AS year,
         (epoch_us(reported_at) - epoch_us(CAST(day AS TIMESTAMP))) / 3600000000.0 AS delay
  FROM d WHERE day IS NOT NULL
)
SELECT year, count(*) AS reports, count(*) FILTER (WHERE delay > 720) AS late_reports,
       avg(delay) AS mean_delay_hours
FROM r GROUP BY year
