SELECT s.ticket_id, f.priority_name, f.segment_name, s.created_at + to_microseconds(CAST(f.response_hours * 3600000000 AS BIGINT)) AS due_at,
  (epoch_us(TIMESTAMP '2026-01-24 12:00:00') - epoch_us(s.created_at + to_microseconds(CAST(f.response_hours * 3600000000 AS BIGINT)))) / 3600000000.0 AS hours_overdue
FROM state s JOIN durations d USING (ticket_id) JOIN sla_flag f USING (ticket_id)
WHERE s.status IN ('New', 'In Progress') AND (d.first_response_at IS NULL OR d.first_response_at > TIMESTAMP '2026-01-24 12:00:00')
  AND s.created_at + to_microseconds(CAST(f.response_hours * 3600000000 AS BIGINT)) < TIMESTAMP '2026-01-24 12:00:00'
