-- Months ranked by descending casualties, ties sharing a rank.
WITH t AS (
  SELECT month, CAST(sum(c) AS BIGINT) AS casualties
  FROM (
    SELECT string_split(regexp_replace(incident_date, '-+$', ''), '-')[2] AS month,
           CAST(n_killed AS BIGINT) + n_injured AS c
    FROM incidents
    WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL
  ) r
  WHERE month IS NOT NULL
  GROUP BY month
)
SELECT month, casualties, CAST(rank() OVER (ORDER BY casualties DESC) AS INTEGER) AS rank FROM t
