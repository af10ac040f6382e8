-- Per folded state: incidents, corrected incidents, their percentage and mean absolute change.
WITH r AS (
  SELECT DISTINCT ON (incident_id, reported_at) incident_id, reported_at, state,
         CAST(n_killed AS BIGINT) + n_injured AS c
  FROM incidents
), per AS (
  SELECT incident_id, count(*) AS reports,
         arg_min_null(c, reported_at) AS first_c,
         arg_max_null(c, reported_at) AS last_c,
         arg_max_null(state, reported_at) AS last_state
  FROM r GROUP BY incident_id
), k AS (
  SELECT CASE WHEN trim(last_state) <> '' THEN lower(trim(last_state)) END AS state_key,
         reports >= 2 AS is_corrected,
         CASE WHEN reports >= 2 THEN abs(last_c - first_c) END AS abs_change
  FROM per
)
SELECT state_key, count(*) AS incidents, count(*) FILTER (WHERE is_corrected) AS corrected,
       floor(CAST(count(*) FILTER (WHERE is_corrected) AS DOUBLE) / count(*) * 100 * 100 + 0.5) / 100 AS corrected_pct,
       avg(abs_change) AS mean_abs_change
FROM k WHERE state_key IS NOT NULL GROUP BY state_key
