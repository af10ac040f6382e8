-- Per-document line counts and lengths in code points.
SELECT doc_id, count(*) AS lines,
       count(*) FILTER (WHERE text IS NULL) AS null_lines,
       count(*) FILTER (WHERE text = '') AS empty_lines,
       CAST(max(length(text)) AS INTEGER) AS max_chars,
       CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS total_chars
FROM text_lines
GROUP BY doc_id
