-- Incidents and casualties per characteristic tag (latest reports, a tag once per incident).
WITH l AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
), t AS (
  SELECT unnest(list_distinct(list_filter(characteristics, lambda x: x IS NOT NULL))) AS tag,
         coalesce(CAST(n_killed AS BIGINT), 0) + coalesce(n_injured, 0) AS c
  FROM l
)
SELECT tag, count(*) AS incidents, CAST(sum(c) AS BIGINT) AS casualties FROM t GROUP BY tag
