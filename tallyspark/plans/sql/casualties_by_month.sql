-- Casualties per calendar month (second '-' piece of the date text), pooled over years.
SELECT month, CAST(sum(c) AS BIGINT) AS casualties
FROM (
  SELECT string_split(regexp_replace(incident_date, '-+$', ''), '-')[2] AS month,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
  WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
) t
WHERE month IS NOT NULL
GROUP BY month
