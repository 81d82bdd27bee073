SELECT a.agent_code, count(s.ticket_id) AS tickets_resolved,
  CAST(CASE WHEN count(c.csat) = 0 THEN NULL
       ELSE (200 * sum(c.csat) + count(c.csat)) // (2 * count(c.csat)) / 100.0 END AS DECIMAL(3,2)) AS avg_satisfaction
FROM agents a
LEFT JOIN state s ON s.agent_code = a.agent_code AND s.status IN ('Resolved', 'Closed')
LEFT JOIN csat c ON c.ticket_id = s.ticket_id GROUP BY a.agent_code
