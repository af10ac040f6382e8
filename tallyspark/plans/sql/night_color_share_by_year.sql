-- Night color shares per accident year.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents),
c AS (
  SELECT split_part(acc_date, '-', 1) AS year, vehicle_color AS color, count(*) AS n FROM h
  WHERE hour IS NOT NULL AND (hour >= 20 OR hour < 6) AND acc_date IS NOT NULL
    AND vehicle_color IS NOT NULL AND vehicle_color <> '0'
  GROUP BY 1, 2
)
SELECT year, color, n,
       floor(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY year) * 100 * 100 + 0.5) / 100 AS pct
FROM c
