-- Night counts per color from valid accident feed lines, plus the total row.
WITH p AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM accident_lines
), q AS (
  SELECT file_name, line_no, value, len(f) AS nf, f[2] AS time, f[8] AS color,
         CASE WHEN regexp_full_match(split_part(f[2], ':', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(f[2], ':', 1) AS INTEGER) END AS hour
  FROM p
), r AS (
  SELECT *, (hour >= 20 OR hour < 6) AS night,
         CASE WHEN nf < 2 THEN 'no_time' WHEN hour IS NULL THEN 'bad_hour'
              WHEN (hour >= 20 OR hour < 6) AND color IS NULL THEN 'no_color' END AS reason
  FROM q
), c AS (SELECT color FROM r WHERE reason IS NULL AND night AND color <> '0')
SELECT color, count(*) AS n, false AS is_total FROM c GROUP BY color
UNION ALL
SELECT 'total' AS color, count(*) AS n, true AS is_total FROM c HAVING count(*) > 0
