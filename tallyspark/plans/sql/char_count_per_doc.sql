-- The character count per document.
SELECT doc_id, count(*) AS lines,
       CAST(sum(length(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\x0B\f_!?.]', '', 'g'))) AS BIGINT) AS chars
FROM text_lines
WHERE text IS NOT NULL
GROUP BY doc_id
