-- Night accidents (hour >= 20 or < 6) per known color, plus the grand-total row.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents),
r AS (
  SELECT vehicle_color AS color FROM h
  WHERE hour IS NOT NULL AND (hour >= 20 OR hour < 6)
    AND vehicle_color IS NOT NULL AND vehicle_color <> '0'
)
SELECT color, count(*) AS n, false AS is_total FROM r GROUP BY color
UNION ALL
SELECT 'total' AS color, count(*) AS n, true AS is_total FROM r HAVING count(*) > 0
