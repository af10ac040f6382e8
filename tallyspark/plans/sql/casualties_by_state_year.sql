-- Reports and casualties per (state, year).
SELECT state, split_part(incident_date, '-', 1) AS year, count(*) AS reports,
       CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
FROM incidents
WHERE state IS NOT NULL AND incident_date IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
GROUP BY 1, 2
