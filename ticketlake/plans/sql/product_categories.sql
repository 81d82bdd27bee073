SELECT p.product_name, f.category_name, count(*) AS ticket_count, avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours
FROM fact f JOIN product p USING (ticket_id)
WHERE f.created_at >= TIMESTAMP '2026-01-24 12:00:00' - INTERVAL 3 MONTH AND f.category_name IS NOT NULL AND p.product_name IS NOT NULL
GROUP BY p.product_name, f.category_name HAVING count(*) > 5
