-- Occurrences of every code point of the raw text.
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS ch FROM text_lines WHERE text IS NOT NULL) t
GROUP BY ch
