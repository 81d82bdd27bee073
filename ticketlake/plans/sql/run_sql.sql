SELECT priority_name, count(*) AS open_tickets,
  avg(CAST(trunc((epoch_us(TIMESTAMP '2026-01-24 12:00:00') - epoch_us(created_at)) / 1000000.0) AS BIGINT) / 3600.0) AS avg_age_hours,
  count(*) FILTER (WHERE agent_code IS NULL) AS unassigned
FROM fact WHERE status IN ('New', 'In Progress')
GROUP BY priority_name, priority_level ORDER BY priority_level
