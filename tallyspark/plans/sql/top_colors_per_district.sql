-- The three most frequent folded colors per district, ties kept.
WITH c AS (
  SELECT district, lower(trim(vehicle_color)) AS color_key, count(*) AS n FROM accidents
  WHERE district IS NOT NULL AND vehicle_color IS NOT NULL
    AND lower(trim(vehicle_color)) <> '' AND lower(trim(vehicle_color)) <> '0'
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY district ORDER BY n DESC) AS INTEGER) AS rank FROM c
)
SELECT district, color_key, n, rank FROM r WHERE rank <= 3
