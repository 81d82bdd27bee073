SELECT source, language_code, count(*) AS total_tickets, avg(CAST(first_response_minutes AS DOUBLE)) AS avg_first_response_minutes,
  avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours
FROM fact WHERE created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 30 DAY GROUP BY source, language_code
