SELECT d.delivery_id, d.ticket_id,
  CASE WHEN d.ticket_id NOT IN (SELECT ticket_id FROM feed WHERE received_at < TIMESTAMP '2025-12-01 00:00:00')
        AND d.rn = 1 THEN 'appended' ELSE 'rejected_existing' END AS action
FROM (SELECT delivery_id, ticket_id, row_number() OVER (PARTITION BY ticket_id ORDER BY received_at, delivery_id) AS rn
      FROM (SELECT DISTINCT delivery_id, ticket_id, received_at FROM feed WHERE received_at >= TIMESTAMP '2025-12-01 00:00:00')) d
