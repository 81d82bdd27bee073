SELECT ticket_id,
  count(*) FILTER (WHERE status IN ('New', 'In Progress') AND previous_status IN ('Resolved', 'Closed', 'Cancelled')) AS reopen_count,
  count(*) FILTER (WHERE status IN ('New', 'In Progress') AND previous_status IN ('Closed', 'Cancelled')) AS forbidden_reopens,
  max(changed_at) FILTER (WHERE status IN ('New', 'In Progress') AND previous_status IN ('Resolved', 'Closed', 'Cancelled')) AS last_reopened_at
FROM events GROUP BY ticket_id
