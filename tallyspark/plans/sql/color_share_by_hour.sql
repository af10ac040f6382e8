-- Each known color's share of the hour's accidents.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents),
c AS (
  SELECT hour, vehicle_color AS color, count(*) AS n FROM h
  WHERE hour IS NOT NULL AND vehicle_color IS NOT NULL AND vehicle_color <> '0'
  GROUP BY 1, 2
)
SELECT hour, color, n,
       floor(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY hour) * 100 * 100 + 0.5) / 100 AS pct
FROM c
