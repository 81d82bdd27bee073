SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end, source,
  count(DISTINCT delivery_id) AS deliveries, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT ticket_id) FILTER (WHERE api_user_id = 'svc-monitor') AS alerts
FROM feed GROUP BY 1, 2, 3
