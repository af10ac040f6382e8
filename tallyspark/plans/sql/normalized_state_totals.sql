-- Reports and casualties per folded state (trimmed, lower-cased), blanks left out.
SELECT lower(trim(state)) AS state_key, count(*) AS reports,
       CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
FROM incidents
WHERE state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL AND trim(state) <> ''
GROUP BY 1
