SELECT CASE WHEN f.category_key IS NULL THEN 'Service Desk' ELSE t.queue_name END AS queue_name, f.status,
  count(*) AS ticket_count, avg(CAST(f.resolution_minutes AS DOUBLE)) AS avg_resolution_minutes
FROM fact f LEFT JOIN category_tree t ON t.category_key = f.category_key GROUP BY 1, 2 ORDER BY ticket_count DESC, 1, 2
