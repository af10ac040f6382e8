-- Reports failing validation with the first failed check and their number of copies.
WITH r AS (
  SELECT incident_id, reported_at,
         CASE WHEN incident_date IS NULL THEN 'null_date'
              WHEN NOT regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR TRY_CAST(incident_date AS DATE) IS NULL THEN 'bad_date'
              WHEN state IS NULL OR trim(state) = '' THEN 'null_state'
              WHEN n_killed IS NULL OR n_injured IS NULL THEN 'null_counts'
              WHEN n_killed < 0 OR n_injured < 0 THEN 'negative_counts'
         END AS reason
  FROM incidents
)
SELECT incident_id, reported_at, count(*) AS copies, reason
FROM r WHERE reason IS NOT NULL GROUP BY incident_id, reported_at, reason
