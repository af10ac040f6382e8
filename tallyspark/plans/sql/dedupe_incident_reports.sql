-- One row per distinct (incident_id, reported_at).
SELECT DISTINCT ON (incident_id, reported_at) * FROM incidents
