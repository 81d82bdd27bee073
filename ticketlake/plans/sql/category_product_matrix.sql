SELECT f.category_name, p.product_name, count(*) AS total_tickets, avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  count(*) FILTER (WHERE f.breached = true) AS sla_breaches
FROM fact f JOIN product p USING (ticket_id)
WHERE f.created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 90 DAY AND f.category_name IS NOT NULL AND p.product_name IS NOT NULL
GROUP BY f.category_name, p.product_name
