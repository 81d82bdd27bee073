SELECT avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_hours, min(CAST(resolution_minutes AS DOUBLE) / 60) AS min_hours,
  max(CAST(resolution_minutes AS DOUBLE) / 60) AS max_hours
FROM fact WHERE resolved_at IS NOT NULL
