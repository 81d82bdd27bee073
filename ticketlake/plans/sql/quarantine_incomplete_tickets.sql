SELECT delivery_id, ticket_id, reason IS NOT NULL AS quarantined, reason FROM flags
