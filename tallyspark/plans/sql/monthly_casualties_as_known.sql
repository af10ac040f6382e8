-- Every incident's latest report is looked up anew for the end of every month.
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
)
SELECT since.incident_month, strftime(months.known, '%Y-%m') AS known_at,
       coalesce(incidents, 0) AS incidents, CAST(coalesce(casualties, 0) AS BIGINT) AS casualties
FROM since
JOIN months ON months.known >= first_known
LEFT JOIN counted ON counted.incident_month = since.incident_month AND counted.known = months.known
