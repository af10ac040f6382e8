WITH w AS (
  SELECT doc_id, line_no, unnest(regexp_split_to_array(
           lower(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')),
           '[ \t\n\r\f]+')) AS word
  FROM text_lines WHERE text IS NOT NULL
)
SELECT word, doc_id, count(*) AS n, list_sort(list_distinct(list(line_no))) AS lines
FROM w WHERE word <> '' GROUP BY word, doc_id
