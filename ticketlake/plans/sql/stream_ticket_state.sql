SELECT s.ticket_id, s.first_new_at AS created_at, coalesce(s.last_status, 'New') AS status,
  CASE WHEN coalesce(s.last_status, 'New') IN ('Resolved', 'Closed') THEN s.last_resolved_at END AS resolved_at,
  CASE WHEN coalesce(s.last_status, 'New') = 'Closed' THEN s.last_closed_at END AS closed_at,
  s.agent_code, CAST(coalesce(s.reopened_count, 0) AS INTEGER) AS reopened_count,
  coalesce(s.max_changed_at, s.first_new_at) AS last_changed_at
FROM (SELECT DISTINCT ticket_id FROM updates) t LEFT JOIN summary s USING (ticket_id)
