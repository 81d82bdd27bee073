SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
  monthname(created_at) AS month_name, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Closed') AS closed_tickets,
  avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours
FROM fact GROUP BY ALL ORDER BY year DESC, month DESC
