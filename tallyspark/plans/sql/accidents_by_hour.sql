-- Accidents and injured people per hour of day.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour FROM accidents)
SELECT hour, count(*) AS accidents, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured
FROM h WHERE hour IS NOT NULL GROUP BY hour
