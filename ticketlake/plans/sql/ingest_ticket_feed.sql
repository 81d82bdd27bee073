SELECT ticket_id, source, created_at, status, resolved_at, closed_at, agent_code, reopened_count,
  submitter_user_id, submitter_email, submitter_name, priority_name, category_name, language_code, resolution_minutes, breached
FROM fact
