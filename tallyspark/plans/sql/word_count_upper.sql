-- Token counts of whole upper-cased lines ('ß' maps to 'SS' as in the full Unicode mapping).
SELECT word, count(*) AS n
FROM (
  SELECT unnest(regexp_split_to_array(upper(replace(text, 'ß', 'SS')), '[ \t\n\r\f]+')) AS word
  FROM text_lines WHERE text IS NOT NULL
) t
WHERE word <> ''
GROUP BY word
