SELECT ticket_id, priority_name, segment_name, policy_id, resolution_hours, deadline, breached FROM sla_flag
