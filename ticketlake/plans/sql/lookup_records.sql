SELECT l.ticket_id, l.source, l.received_at, l.subject, s.email AS submitter_email
FROM latest l JOIN submitter s USING (ticket_id)
WHERE l.ticket_id IN (SELECT ticket_id FROM (SELECT DISTINCT ticket_id FROM feed) ORDER BY ticket_id LIMIT 100)
   OR s.email IN ('alerts@monitor.example.net', 'nobody@example.com')
