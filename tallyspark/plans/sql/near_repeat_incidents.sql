WITH latest AS (
  SELECT incident_id, arg_max(struct_pack(d := incident_date, lat := latitude, lon := longitude), reported_at) AS r
  FROM incidents GROUP BY incident_id
),
placed AS (
  SELECT incident_id, TRY_CAST(r.d AS DATE) AS day, r.lat AS lat, r.lon AS lon
  FROM latest
  WHERE regexp_full_match(r.d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r.d AS DATE) IS NOT NULL
    AND NOT isnan(r.lat) AND NOT isnan(r.lon) AND abs(r.lat) <= 90 AND abs(r.lon) <= 180
)
SELECT a.incident_id, a.day AS incident_date, count(*) AS forerunners, CAST(min(a.day - b.day) AS INTEGER) AS days_since_last
FROM placed a JOIN placed b ON a.day - b.day BETWEEN 1 AND 14
WHERE 2 * 6371 * asin(least(1, sqrt(power(sin(radians(a.lat - b.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(a.lon - b.lon) / 2), 2)))) <= 5
GROUP BY a.incident_id, a.day
