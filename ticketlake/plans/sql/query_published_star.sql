SELECT 'category' AS query, category_name AS label, CAST(count(*) AS DOUBLE) AS value
FROM fact WHERE year(created_at) = 2025 AND category_name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'area', coalesce(t.queue_name, 'Service Desk'), avg(CAST(f.resolution_minutes AS DOUBLE) / 60)
FROM fact f LEFT JOIN category_tree t USING (category_key) WHERE f.status = 'Resolved' GROUP BY 2
UNION ALL
SELECT 'month', strftime(created_at, '%Y-%m'), count(*) FROM fact GROUP BY 2
