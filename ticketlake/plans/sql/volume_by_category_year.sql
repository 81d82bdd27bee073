SELECT category_name, count(*) AS total FROM fact
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at < TIMESTAMP '2026-01-01 00:00:00' AND category_name IS NOT NULL
GROUP BY category_name ORDER BY total DESC, category_name
