-- Token counts of whole lower-cased lines.
SELECT word, count(*) AS n
FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\r\f]+')) AS word
  FROM text_lines WHERE text IS NOT NULL
) t
WHERE word <> ''
GROUP BY word
