SELECT CAST(h.hour AS INTEGER) AS hour,
  CASE WHEN h.hour >= 18 THEN 'Evening' WHEN h.hour >= 12 THEN 'Afternoon' WHEN h.hour >= 6 THEN 'Morning' ELSE 'Night' END AS time_of_day,
  h.hour >= 9 AND h.hour < 17 AS business_hours, coalesce(c.tickets, 0) AS tickets
FROM (SELECT range AS hour FROM range(24)) h
LEFT JOIN (SELECT hour(created_at) AS hour, count(*) AS tickets FROM fact GROUP BY 1) c ON c.hour = h.hour ORDER BY 1
