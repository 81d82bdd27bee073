SELECT priority_name, count(*) AS ticket_count, avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  min(CAST(resolution_minutes AS DOUBLE) / 60) AS min_resolution_hours, max(CAST(resolution_minutes AS DOUBLE) / 60) AS max_resolution_hours
FROM fact WHERE resolved_at IS NOT NULL GROUP BY priority_name, priority_level ORDER BY priority_level
