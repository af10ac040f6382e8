-- Casualties per (state, city), ranked within the state.
WITH t AS (
  SELECT state, city_or_county, CAST(sum(CAST(n_killed AS BIGINT) + n_injured) AS BIGINT) AS casualties
  FROM incidents
  WHERE state IS NOT NULL AND city_or_county IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL
  GROUP BY 1, 2
)
SELECT state, city_or_county, casualties,
       CAST(rank() OVER (PARTITION BY state ORDER BY casualties DESC) AS INTEGER) AS rank
FROM t
