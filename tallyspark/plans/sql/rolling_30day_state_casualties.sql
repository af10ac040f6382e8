-- Per state and day: the day's casualties and those of the 30 days ending on it.
WITH d AS (
  SELECT state,
         CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
), daily AS (
  SELECT state, day, CAST(sum(c) AS BIGINT) AS casualties_day FROM d WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT state, day, casualties_day,
       CAST(sum(casualties_day) OVER (PARTITION BY state ORDER BY day
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS casualties_30d
FROM daily
