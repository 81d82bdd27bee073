SELECT update_id, ticket_id, status, lag(status) OVER w AS previous_status, changed_by, changed_at,
  CAST(round(CAST(trunc((epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) / 60.0, 2)
       AS DECIMAL(10,2)) AS duration_minutes, reason
FROM mapped WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, update_id)
