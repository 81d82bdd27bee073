SELECT 'tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS record_key, 'resolved_before_created' AS rule, 'error' AS severity
FROM state WHERE resolved_at < created_at
UNION ALL SELECT 'tickets', CAST(ticket_id AS VARCHAR), 'closed_before_resolved', 'error' FROM state WHERE closed_at < resolved_at
UNION ALL SELECT 'status_updates', CAST(update_id AS VARCHAR), 'csat_range', 'error' FROM (SELECT DISTINCT update_id, csat FROM updates)
  WHERE csat IS NOT NULL AND NOT (csat BETWEEN 1 AND 5)
UNION ALL SELECT 'interactions', CAST(interaction_id AS VARCHAR), 'negative_duration', 'error'
  FROM (SELECT DISTINCT interaction_id, duration_seconds FROM interactions) WHERE duration_seconds < 0
UNION ALL SELECT DISTINCT 'interactions', CAST(i.interaction_id AS VARCHAR), 'before_creation', 'error'
  FROM interactions i JOIN state s USING (ticket_id) WHERE timezone('UTC', i.occurred_at) < s.created_at
