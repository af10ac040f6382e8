-- Accidents per known color between 07:00 and 10:00.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents)
SELECT vehicle_color AS color, count(*) AS n FROM h
WHERE hour IS NOT NULL AND hour >= 7 AND hour < 10
  AND vehicle_color IS NOT NULL AND vehicle_color <> '0'
GROUP BY 1
