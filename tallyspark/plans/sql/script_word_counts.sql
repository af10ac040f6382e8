-- Word occurrences and distinct words per writing system.
WITH w AS (SELECT * FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')), '[ \t\n\r\f]+')) AS word FROM text_lines WHERE text IS NOT NULL) t WHERE word <> ''),
s AS (
  SELECT word, CASE WHEN regexp_full_match(word, '[\x{AC00}-\x{D7A3}]+') THEN 'hangul'
                    WHEN regexp_full_match(word, '[a-zA-Z]+') THEN 'latin'
                    WHEN regexp_full_match(word, '[0-9]+') THEN 'digits'
                    ELSE 'mixed' END AS script
  FROM w
)
SELECT script, count(*) AS n, count(DISTINCT word) AS distinct_words FROM s GROUP BY script
