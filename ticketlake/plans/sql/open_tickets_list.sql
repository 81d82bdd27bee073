SELECT f.ticket_id, f.submitter_name, a.agent_name, f.priority_name, f.status, f.created_at, f.subject
FROM fact f JOIN agents a ON a.agent_code = f.agent_code
WHERE f.status IN ('New', 'In Progress') ORDER BY f.priority_level, f.created_at, f.ticket_id
