SELECT a.agent_name, count(*) AS tickets_assigned, count(*) FILTER (WHERE f.status IN ('New', 'In Progress')) AS open_tickets
FROM fact f JOIN agents a ON a.agent_code = f.agent_code GROUP BY a.agent_name ORDER BY open_tickets DESC, a.agent_name
