-- Incidents with two or more distinct reports: first and latest casualties.
WITH r AS (
  SELECT DISTINCT incident_id, reported_at, CAST(n_killed AS BIGINT) + n_injured AS c FROM incidents
)
SELECT incident_id, count(*) AS reports,
       arg_min_null(c, reported_at) AS first_casualties,
       arg_max_null(c, reported_at) AS latest_casualties,
       arg_max_null(c, reported_at) - arg_min_null(c, reported_at) AS change
FROM r GROUP BY incident_id HAVING count(*) >= 2
