SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM (
  SELECT 'ticket_feed' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE ticket_id IN (SELECT ticket_id FROM state WHERE status = 'Cancelled')) AS rows_deleted FROM ticket_feed
  UNION ALL SELECT 'status_updates', count(*), count(*) FILTER (WHERE ticket_id IN (SELECT ticket_id FROM state WHERE status = 'Cancelled'))
  FROM status_updates
  UNION ALL SELECT 'interactions', count(*), count(*) FILTER (WHERE ticket_id IN (SELECT ticket_id FROM state WHERE status = 'Cancelled'))
  FROM interactions)
