-- The three words of each document with the highest tf * idf, ties kept.
WITH w AS (SELECT * FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')), '[ \t\n\r\f]+')) AS word FROM text_lines WHERE text IS NOT NULL) t WHERE word <> ''),
c AS (SELECT doc_id, word, count(*) AS n FROM w GROUP BY 1, 2),
dl AS (SELECT doc_id, sum(n) AS doc_words FROM c GROUP BY doc_id),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nd AS (SELECT CAST(count(*) AS DOUBLE) AS docs FROM dl),
s AS (
  SELECT c.doc_id, c.word, (CAST(c.n AS DOUBLE) / dl.doc_words) * ln(nd.docs / df.df) AS score
  FROM c JOIN dl USING (doc_id) JOIN df USING (word), nd
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY doc_id ORDER BY score DESC) AS INTEGER) AS rank FROM s)
SELECT doc_id, word, score, rank FROM r WHERE rank <= 3
