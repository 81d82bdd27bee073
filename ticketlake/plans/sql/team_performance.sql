SELECT a.team, count(DISTINCT f.agent_code) AS num_agents, count(*) AS tickets_resolved,
  avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours, avg(CAST(f.first_response_minutes AS DOUBLE)) AS avg_first_response_minutes,
  count(*) FILTER (WHERE f.breached = true) AS sla_breaches
FROM fact f JOIN agents a ON a.agent_code = f.agent_code WHERE f.resolved_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 30 DAY GROUP BY a.team
