-- Feed lines without a report once both tables have moved more than an hour past them.
SELECT file_name, line_no, incident_id, incident_date, reported_at
FROM feed_receipts l
WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.incident_id = l.incident_id AND i.reported_at = l.reported_at)
  AND l.reported_at + INTERVAL 1 HOUR < (SELECT least((SELECT max(reported_at) FROM feed_receipts), (SELECT max(reported_at) FROM incidents)))
