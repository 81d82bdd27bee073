SELECT f.agent_code, a.agent_name, a.team, count(*) AS tickets_handled, avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  avg(CAST(f.first_response_minutes AS DOUBLE)) AS avg_first_response_minutes, avg(CAST(f.csat AS DOUBLE)) AS avg_satisfaction,
  count(*) FILTER (WHERE f.breached = true) AS sla_breaches
FROM fact f JOIN agents a ON a.agent_code = f.agent_code
WHERE f.resolved_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 30 DAY GROUP BY f.agent_code, a.agent_name, a.team ORDER BY tickets_handled DESC, f.agent_code
