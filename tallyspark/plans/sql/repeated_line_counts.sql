-- Non-blank lines occurring at least twice, with their documents.
SELECT text, count(*) AS occurrences, count(DISTINCT doc_id) AS docs
FROM text_lines
WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \t\n\x0B\f\r]*')
GROUP BY text
HAVING count(*) >= 2
