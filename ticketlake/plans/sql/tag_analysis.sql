SELECT b.tag_name, count(DISTINCT b.ticket_id) AS ticket_count, avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  avg(CAST(f.csat AS DOUBLE)) AS avg_satisfaction
FROM bridge b JOIN fact f USING (ticket_id)
WHERE f.created_at >= TIMESTAMP '2026-01-24 12:00:00' - INTERVAL 1 MONTH GROUP BY b.tag_name HAVING count(DISTINCT b.ticket_id) > 10
