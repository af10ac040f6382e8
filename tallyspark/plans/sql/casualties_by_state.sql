-- Casualties per state exactly as written.
SELECT state, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
FROM incidents
WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
GROUP BY state
