-- Estimates at the end of March 2018 from the growth of earlier months, then what the months became.
WITH reports AS (
    SELECT incident_id, CAST(reported_at AS TIMESTAMP) AS arrived, CAST(n_killed AS BIGINT) + n_injured AS c,
           CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(incident_date AS DATE) END AS day
    FROM incidents
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(arrived)), date_trunc('month', max(arrived)), INTERVAL 1 MONTH)) AS known
    FROM reports
), standing AS (
    SELECT known, incident_id, arg_max({'day': day, 'c': c}, arrived) AS r
    FROM months JOIN reports ON arrived < known + INTERVAL 1 MONTH
    GROUP BY known, incident_id
), counted AS (
    SELECT strftime(r.day, '%Y-%m') AS incident_month, known, count(*) AS incidents, sum(r.c) AS casualties
    FROM standing
    WHERE r.day IS NOT NULL AND r.c IS NOT NULL
    GROUP BY ALL
), since AS (
    SELECT incident_month, min(known) AS first_known FROM counted GROUP BY ALL
), c AS (
    SELECT incident_month AS m, known, incidents, casualties, date_diff('month', strptime(incident_month, '%Y-%m'), known) AS k
    FROM counted
), g AS (
    SELECT a.k, CASE WHEN sum(coalesce(b.casualties, 0)) > 0 THEN sum(coalesce(n.casualties, 0)) / sum(coalesce(b.casualties, 0)) ELSE 1 END AS g
    FROM (SELECT unnest(generate_series(0, 120)) AS k) a
    JOIN (SELECT DISTINCT m FROM c) s ON strptime(s.m, '%Y-%m') + to_months(CAST(a.k + 1 AS INTEGER)) <= DATE '2018-03-01'
    LEFT JOIN c b ON b.m = s.m AND b.k = a.k
    LEFT JOIN c n ON n.m = s.m AND n.k = a.k + 1
    GROUP BY a.k
)
SELECT c.m AS incident_month, CAST(c.casualties AS BIGINT) AS known,
       c.casualties * coalesce((SELECT product(g.g) FROM g WHERE g.k >= c.k), 1) AS estimate,
       CAST(coalesce((SELECT l.casualties FROM c l WHERE l.m = c.m AND l.known = (SELECT max(known) FROM months)), 0) AS BIGINT) AS settled
FROM c
WHERE c.known = DATE '2018-03-01' AND c.k >= 0
