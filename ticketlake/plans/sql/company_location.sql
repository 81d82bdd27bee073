SELECT u.company, u.city, u.segment, count(*) AS tickets, avg(CAST(f.csat AS DOUBLE)) AS avg_satisfaction
FROM fact f JOIN users_now u ON u.user_id = f.submitter_user_id
WHERE f.created_at >= TIMESTAMP '2026-01-24 00:00:00' - INTERVAL 90 DAY GROUP BY u.company, u.city, u.segment
