SELECT c.ticket_id, c.category_key,
  CASE WHEN c.category_key IS NULL THEN 'Service Desk' ELSE t.queue_name END AS queue_name,
  CASE WHEN c.category_key IS NULL THEN 'default' ELSE 'category' END AS routed_by
FROM category c LEFT JOIN category_tree t ON t.category_key = c.category_key
