SELECT 'incidents' AS missing_in, file_name, line_no, incident_id, incident_date, reported_at
FROM feed_receipts AS f
WHERE NOT EXISTS (
    SELECT 1 FROM incidents AS i
    WHERE i.incident_id = f.incident_id AND i.reported_at = f.reported_at
      AND i.incident_date IS NOT DISTINCT FROM f.incident_date)
UNION ALL
SELECT 'feed', NULL, NULL, incident_id, min(incident_date), reported_at
FROM incidents AS i
WHERE NOT EXISTS (
    SELECT 1 FROM feed_receipts AS f
    WHERE i.incident_id = f.incident_id AND i.reported_at = f.reported_at
      AND i.incident_date IS NOT DISTINCT FROM f.incident_date)
GROUP BY incident_id, reported_at
