-- Casualties per year (date text before the first '-'), every report counted.
SELECT split_part(incident_date, '-', 1) AS year,
       CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
FROM incidents
WHERE incident_date IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
GROUP BY 1
