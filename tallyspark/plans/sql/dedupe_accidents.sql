-- One row per distinct accident_id.
SELECT DISTINCT ON (accident_id) * FROM accidents
