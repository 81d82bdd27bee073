SELECT f.submitter_name AS customer_name, u.company, f.submitter_email AS email, count(*) AS total_tickets,
  avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution
FROM fact f LEFT JOIN users_now u ON u.user_id = f.submitter_user_id
WHERE f.created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 90 DAY
GROUP BY 1, 2, 3
ORDER BY total_tickets DESC, email NULLS FIRST, customer_name NULLS FIRST, company NULLS FIRST LIMIT 10
