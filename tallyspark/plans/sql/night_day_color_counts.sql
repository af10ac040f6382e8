-- Night and day accidents per folded color.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour, lower(trim(vehicle_color)) AS color_key FROM accidents)
SELECT color_key,
       count(*) FILTER (WHERE hour >= 20 OR hour < 6) AS night_n,
       count(*) FILTER (WHERE NOT (hour >= 20 OR hour < 6)) AS day_n
FROM h
WHERE hour IS NOT NULL AND color_key IS NOT NULL AND color_key <> '' AND color_key <> '0'
GROUP BY color_key
