SELECT CAST(created_at AS DATE) AS created_date, dayname(CAST(created_at AS DATE)) AS day_name, count(*) AS tickets
FROM fact WHERE created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 7 DAY GROUP BY 1, 2 ORDER BY 1
