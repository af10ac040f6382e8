-- Monthly casualties with the running total through each year.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
), m AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         CAST(sum(c) AS BIGINT) AS casualties
  FROM d WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT year, month, casualties,
       CAST(sum(casualties) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM m
