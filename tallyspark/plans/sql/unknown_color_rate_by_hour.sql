-- Share of accidents with an unknown color per hour.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents)
SELECT hour, count(*) AS accidents,
       count(*) FILTER (WHERE vehicle_color IS NULL OR trim(vehicle_color) = '' OR trim(vehicle_color) = '0') AS unknown,
       CAST(count(*) FILTER (WHERE vehicle_color IS NULL OR trim(vehicle_color) = '' OR trim(vehicle_color) = '0') AS DOUBLE) / count(*) AS rate
FROM h WHERE hour IS NOT NULL GROUP BY hour
