SELECT s.ticket_id, f.priority_name, f.segment_name, d.due_at
FROM state s
JOIN sla_flag f USING (ticket_id)
JOIN (SELECT ticket_id, created_at + to_microseconds(CAST(response_hours * 3600000000 AS BIGINT)) AS due_at
      FROM state JOIN sla_flag USING (ticket_id)) d USING (ticket_id)
LEFT JOIN first_response r USING (ticket_id)
WHERE d.due_at < TIMESTAMP '2026-01-24 12:00:00'
  AND (r.first_response_at IS NULL OR r.first_response_at > d.due_at)
  AND coalesce((SELECT arg_max(e.status, (e.changed_at, e.update_id)) FROM events e
                WHERE e.ticket_id = s.ticket_id AND e.changed_at <= d.due_at), 'New') IN ('New', 'In Progress')
