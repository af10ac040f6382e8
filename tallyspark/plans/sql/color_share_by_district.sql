-- Each folded color's share of its district's accidents, all hours.
WITH c AS (
  SELECT district, lower(trim(vehicle_color)) AS color_key, count(*) AS n FROM accidents
  WHERE district IS NOT NULL AND vehicle_color IS NOT NULL
    AND lower(trim(vehicle_color)) <> '' AND lower(trim(vehicle_color)) <> '0'
  GROUP BY 1, 2
)
SELECT district, color_key, n,
       floor(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY district) * 100 * 100 + 0.5) / 100 AS pct
FROM c
