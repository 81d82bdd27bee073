SELECT submitter_email, submitter_name, count(*) AS total_tickets,
  count(*) FILTER (WHERE status IN ('New', 'In Progress')) AS open_tickets, avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours
FROM fact WHERE created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 90 DAY GROUP BY submitter_email, submitter_name HAVING count(*) > 5
ORDER BY total_tickets DESC, submitter_email, submitter_name LIMIT 20
