SELECT ticket_id, created_at, status, resolved_at, closed_at, agent_code, reopened_count, last_changed_at FROM state
