SELECT l.ticket_id,
  CASE WHEN t.ticket_id IS NULL THEN l.subject ELSE t.title END AS title,
  CASE WHEN d.ticket_id IS NULL THEN l.body ELSE d.description END AS description,
  CASE WHEN p.ticket_id IS NULL THEN l.priority_text ELSE p.priority END AS priority,
  CASE WHEN s.ticket_id IS NULL THEN 'New' ELSE s.status END AS status
FROM latest l
LEFT JOIN (SELECT ticket_id, title FROM ticket_patches WHERE list_contains(set_fields, 'title')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC NULLS LAST, patch_id DESC NULLS LAST) = 1) t ON t.ticket_id = l.ticket_id
LEFT JOIN (SELECT ticket_id, description FROM ticket_patches WHERE list_contains(set_fields, 'description')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC NULLS LAST, patch_id DESC NULLS LAST) = 1) d ON d.ticket_id = l.ticket_id
LEFT JOIN (SELECT ticket_id, priority FROM ticket_patches WHERE list_contains(set_fields, 'priority')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC NULLS LAST, patch_id DESC NULLS LAST) = 1) p ON p.ticket_id = l.ticket_id
LEFT JOIN (SELECT ticket_id, status FROM ticket_patches WHERE list_contains(set_fields, 'status')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC NULLS LAST, patch_id DESC NULLS LAST) = 1) s ON s.ticket_id = l.ticket_id
