-- Characters left after deleting all but Hangul, ASCII letters and digits, space, tab, VT, FF, _ ! ? .
SELECT 'word' AS label,
       CAST(sum(length(regexp_replace(text, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\x0B\f_!?.]', '', 'g'))) AS BIGINT) AS n
FROM text_lines
WHERE text IS NOT NULL
HAVING count(*) > 0
