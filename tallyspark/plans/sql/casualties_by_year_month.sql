-- Casualties per (year, month) date-text pieces.
SELECT year, month, CAST(sum(c) AS BIGINT) AS casualties
FROM (
  SELECT split_part(incident_date, '-', 1) AS year,
         string_split(regexp_replace(incident_date, '-+$', ''), '-')[2] AS month,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
) t
WHERE month IS NOT NULL
GROUP BY year, month
