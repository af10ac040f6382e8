-- Occurrences and distinct words per cleaned word length.
WITH w AS (SELECT * FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')), '[ \t\n\r\f]+')) AS word FROM text_lines WHERE text IS NOT NULL) t WHERE word <> '')
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n, count(DISTINCT word) AS distinct_words
FROM w GROUP BY 1
