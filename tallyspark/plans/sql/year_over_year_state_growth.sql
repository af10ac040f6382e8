-- Year-over-year percentage change of casualties per state.
WITH d AS (
  SELECT state,
         CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(incident_date AS DATE) END AS day,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
), y AS (
  SELECT state, CAST(year(day) AS INTEGER) AS year, CAST(sum(c) AS BIGINT) AS casualties
  FROM d WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT a.state, a.year, a.casualties, CAST(coalesce(b.casualties, 0) AS BIGINT) AS previous,
       CASE WHEN coalesce(b.casualties, 0) <> 0
            THEN floor(CAST(a.casualties - b.casualties AS DOUBLE) / b.casualties * 100 * 100 + 0.5) / 100
       END AS growth_pct
FROM y a LEFT JOIN y b ON a.state = b.state AND b.year = a.year - 1
