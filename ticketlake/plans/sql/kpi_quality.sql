SELECT 'reopened_tickets' AS metric, CAST(count(*) FILTER (WHERE n >= 1) AS DOUBLE) AS value
FROM (SELECT ticket_id, count(*) FILTER (WHERE status IN ('New', 'In Progress') AND previous_status IN ('Resolved', 'Closed', 'Cancelled')) AS n
      FROM events GROUP BY ticket_id)
UNION ALL
SELECT 'escalated_tickets', CAST(count(*) FILTER (WHERE esc) AS DOUBLE)
FROM (SELECT ticket_id, bool_or(lower(trim(regexp_replace(interaction_type, '[\s\x{00A0}]+', ' ', 'g'))) = 'escalation') AS esc FROM (SELECT DISTINCT * FROM interactions) GROUP BY ticket_id)
UNION ALL
SELECT 'avg_minutes_' || replace(lower(s.status), ' ', '_'), h.v
FROM (SELECT unnest(['New', 'In Progress', 'Resolved', 'Closed', 'Cancelled']) AS status) s
LEFT JOIN (SELECT status, avg(CAST(duration_minutes AS DOUBLE)) AS v FROM (SELECT update_id, ticket_id, status, lag(status) OVER w AS previous_status, changed_by, changed_at,
  CAST(round(CAST(trunc((epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) / 60.0, 2)
       AS DECIMAL(10,2)) AS duration_minutes, reason
FROM mapped WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, update_id)) WHERE status IS NOT NULL AND duration_minutes IS NOT NULL GROUP BY status) h
  USING (status)
