-- Adjacent cleaned word pairs within lines.
WITH w AS (
  SELECT list_filter(regexp_split_to_array(
           lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')),
           '[ \t\n\r\f]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
), p AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM w)
SELECT ws[i] AS first, ws[i + 1] AS second, count(*) AS n FROM p GROUP BY 1, 2
