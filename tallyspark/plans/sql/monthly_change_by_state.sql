-- Month-over-month change in casualties per state.
WITH d AS (
  SELECT state,
         CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
), m AS (
  SELECT state, year(day) * 12 + month(day) AS mi, strftime(day, '%Y-%m') AS month,
         CAST(sum(c) AS BIGINT) AS casualties
  FROM d WHERE day IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.state, a.month, a.casualties, CAST(coalesce(b.casualties, 0) AS BIGINT) AS previous,
       CAST(a.casualties - coalesce(b.casualties, 0) AS BIGINT) AS change
FROM m a LEFT JOIN m b ON a.state = b.state AND b.mi = a.mi - 1
