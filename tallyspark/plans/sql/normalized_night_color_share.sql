-- Night shares per folded color, ranked by count.
WITH h AS (SELECT *, CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour, lower(trim(vehicle_color)) AS color_key FROM accidents),
c AS (
  SELECT color_key, count(*) AS n FROM h
  WHERE hour IS NOT NULL AND (hour >= 20 OR hour < 6)
    AND color_key IS NOT NULL AND color_key <> '' AND color_key <> '0'
  GROUP BY 1
), s AS (SELECT CAST(sum(n) AS DOUBLE) AS total FROM c)
SELECT color_key, n, floor(CAST(n AS DOUBLE) / total * 100 * 100 + 0.5) / 100 AS pct,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM c, s
