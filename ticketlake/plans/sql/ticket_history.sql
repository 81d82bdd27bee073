SELECT h.update_id, h.ticket_id, l.subject, h.status, a.agent_name, h.changed_at, h.duration_minutes
FROM (SELECT update_id, ticket_id, status, lag(status) OVER w AS previous_status, changed_by, changed_at,
  CAST(round(CAST(trunc((epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) / 60.0, 2)
       AS DECIMAL(10,2)) AS duration_minutes, reason
FROM mapped WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, update_id)) h
LEFT JOIN latest l USING (ticket_id) LEFT JOIN agents a ON a.agent_code = h.changed_by
WHERE h.ticket_id = (SELECT min(ticket_id) FROM events WHERE status IN ('New', 'In Progress')
                     AND previous_status IN ('Resolved', 'Closed', 'Cancelled'))
ORDER BY h.changed_at, h.update_id
