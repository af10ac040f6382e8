-- Monthly night share of each folded color and its change from the preceding month.
WITH h AS (
  SELECT lower(trim(vehicle_color)) AS color_key,
         CASE WHEN regexp_full_match(acc_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(acc_date AS DATE) END AS day,
         CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour
  FROM accidents
), c AS (
  SELECT year(day) * 12 + month(day) AS mi, strftime(day, '%Y-%m') AS month, color_key, count(*) AS n
  FROM h
  WHERE hour IS NOT NULL AND (hour >= 20 OR hour < 6) AND day IS NOT NULL
    AND color_key IS NOT NULL AND color_key <> '' AND color_key <> '0'
  GROUP BY 1, 2, 3
), s AS (
  SELECT *, floor(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY mi) * 100 * 100 + 0.5) / 100 AS pct FROM c
)
SELECT a.month, a.color_key, a.n, a.pct, b.pct AS previous_pct, a.pct - b.pct AS change
FROM s a LEFT JOIN s b ON a.color_key = b.color_key AND b.mi = a.mi - 1
