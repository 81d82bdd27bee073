SELECT submitter_email, submitter_name, count(*) AS open_tickets, min(created_at) AS oldest_ticket,
  avg((epoch_us(TIMESTAMP '2026-01-24 12:00:00') - epoch_us(created_at)) / 3600000000.0) AS avg_hours_open
FROM fact WHERE status IN ('New', 'In Progress') GROUP BY submitter_email, submitter_name HAVING count(*) > 3
ORDER BY open_tickets DESC, oldest_ticket, submitter_email
