SELECT ticket_id, submitter_email, submitter_name, created_at, resolved_at, status, priority_name,
  category_name, subject, CAST(csat AS INTEGER) AS satisfaction
FROM fact WHERE submitter_email = 'alerts@monitor.example.net' AND category_name IS NOT NULL ORDER BY created_at DESC, ticket_id
