-- Accidents and injured people per road type and weather, night against day, each accident once.
WITH once AS (SELECT DISTINCT ON (accident_id) * FROM accidents),
h AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+')
                 THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour
  FROM once
)
SELECT road_type, weather, (hour >= 20 OR hour < 6) AS night, count(*) AS accidents,
       CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured,
       CAST(sum(coalesce(injured, 0)) AS DOUBLE) / count(*) AS injured_per_accident
FROM h
WHERE hour IS NOT NULL AND road_type IS NOT NULL AND weather IS NOT NULL
GROUP BY 1, 2, 3
