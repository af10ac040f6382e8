-- The five most frequent cleaned words of each document, ties kept.
WITH w AS (SELECT * FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')), '[ \t\n\r\f]+')) AS word FROM text_lines WHERE text IS NOT NULL) t WHERE word <> ''),
c AS (SELECT doc_id, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY doc_id ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT doc_id, word, n, rank FROM r WHERE rank <= 5
