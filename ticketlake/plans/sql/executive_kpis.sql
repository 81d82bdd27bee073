SELECT count(*) AS total_tickets, count(*) FILTER (WHERE status IN ('New', 'In Progress')) AS open_tickets,
  count(*) FILTER (WHERE status = 'Closed') AS closed_tickets, avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  count(*) FILTER (WHERE breached = true) AS sla_breaches, CAST(CAST((20000 * count(*) FILTER (WHERE breached = false) + count(*)) // nullif(2 * count(*), 0) AS DECIMAL(18,0)) / 100.0 AS DECIMAL(5,2)) AS compliance
FROM fact WHERE created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 30 DAY
