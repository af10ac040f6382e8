-- Odds of a death in incidents whose notes hold a word, against the others.
WITH latest AS (
  SELECT incident_id, arg_max({'notes': notes, 'k': n_killed}, reported_at) AS r FROM incidents GROUP BY incident_id
), noted AS (
  SELECT r.k > 0 AS fatal, list_filter(list_distinct(regexp_split_to_array(
           lower(regexp_replace(r.notes, '[^\x{AC00}-\x{D7A3}0-9a-zA-Z \t\n\x0B\f\r_]', '', 'g')), '[ \t\n\r\f]+')), lambda w: w <> '') AS words
  FROM latest WHERE r.k IS NOT NULL AND r.notes IS NOT NULL
), kept AS (SELECT * FROM noted WHERE len(words) > 0),
t AS (SELECT count(*) AS n, count(*) FILTER (fatal) AS deadly FROM kept),
w AS (SELECT word, count(*) AS incidents, count(*) FILTER (fatal) AS fatal FROM (SELECT fatal, unnest(words) AS word FROM kept) GROUP BY word),
q AS (
  SELECT word, incidents, fatal, fatal + 0.5::DOUBLE AS a, incidents - fatal + 0.5::DOUBLE AS b,
         deadly - fatal + 0.5::DOUBLE AS c, n - deadly - (incidents - fatal) + 0.5::DOUBLE AS d
  FROM w, t
)
SELECT word, incidents, fatal, a * d / (b * c) AS odds_ratio,
       a * d / (b * c) * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
       a * d / (b * c) * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high
FROM q
