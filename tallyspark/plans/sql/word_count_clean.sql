-- Word counts: specials to spaces, underscore kept, case kept.
SELECT word, count(*) AS n
FROM (
  SELECT unnest(regexp_split_to_array(
           regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', ' ', 'g'),
           '[ \t\n\r\f]+')) AS word
  FROM text_lines WHERE text IS NOT NULL
) t
WHERE word <> ''
GROUP BY word
