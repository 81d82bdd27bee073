SELECT submitter_email, submitter_name, count(*) AS total_tickets, avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  count(*) FILTER (WHERE breached = true) AS sla_breaches
FROM fact WHERE created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 30 DAY GROUP BY submitter_email, submitter_name
ORDER BY total_tickets DESC, submitter_email, submitter_name LIMIT 20
