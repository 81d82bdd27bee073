SELECT email, count(DISTINCT ticket_id) AS total_tickets FROM submitter
WHERE email IS NOT NULL AND email <> 'unknown@system.com' GROUP BY email
