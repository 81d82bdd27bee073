SELECT CAST(s.created_at AS DATE) AS created_date, count(*) AS tickets,
  count(*) FILTER (WHERE s.status IN ('New', 'In Progress')) AS open_tickets,
  count(*) FILTER (WHERE s.resolved_at IS NOT NULL) AS resolved_tickets,
  count(*) FILTER (WHERE f.breached = true) AS breaches,
  CAST(sum(d.resolution_minutes) AS DECIMAL(20,2)) AS sum_resolution_minutes
FROM state s LEFT JOIN sla_flag f USING (ticket_id) LEFT JOIN durations d USING (ticket_id) GROUP BY 1
