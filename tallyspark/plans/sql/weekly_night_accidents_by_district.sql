-- Night accidents per district and week (Monday start) with the change from the week before.
WITH once AS (SELECT DISTINCT ON (accident_id) * FROM accidents),
h AS (
  SELECT district,
         CASE WHEN regexp_full_match(acc_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(acc_date AS DATE) END AS day,
         CASE WHEN regexp_full_match(split_part(acc_time, ':', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(acc_time, ':', 1) AS INTEGER) END AS hour
  FROM once
), w AS (
  SELECT district, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS accidents
  FROM h
  WHERE hour IS NOT NULL AND (hour >= 20 OR hour < 6) AND district IS NOT NULL AND day IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.district, a.week_start, a.accidents, CAST(coalesce(b.accidents, 0) AS BIGINT) AS previous,
       CAST(a.accidents - coalesce(b.accidents, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON a.district = b.district AND b.week_start = a.week_start - INTERVAL 7 DAY
