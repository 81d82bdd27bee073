SELECT 'tickets' AS table_name, CAST(l.ticket_id AS VARCHAR) AS record_key, r.rule, 'error' AS severity
FROM latest l JOIN priority p USING (ticket_id),
LATERAL (SELECT unnest([
  CASE WHEN l.subject IS NULL OR regexp_replace(l.subject, '[\s\x{00A0}]+', '', 'g') = '' THEN 'subject_not_null' END,
  CASE WHEN l.body IS NULL OR regexp_replace(l.body, '[\s\x{00A0}]+', '', 'g') = '' THEN 'body_not_null' END,
  CASE WHEN length(l.subject) > 255 THEN 'subject_length' END,
  CASE WHEN length(l.from_email) > 255 THEN 'email_length' END,
  CASE WHEN NOT (l.priority_text IS NULL OR regexp_replace(l.priority_text, '[\s\x{00A0}]+', '', 'g') = '') AND p.defaulted THEN 'priority_known' END
]) AS rule) r WHERE r.rule IS NOT NULL
UNION ALL SELECT DISTINCT 'agents', a.agent_code, 'email_unique', 'error' FROM agents a
  WHERE (SELECT count(*) FROM agents b WHERE lower(b.email) = lower(a.email)) > 1
UNION ALL SELECT DISTINCT 'agents', a.agent_code, 'name_unique', 'warning' FROM agents a
  WHERE (SELECT count(*) FROM agents b WHERE b.agent_name = a.agent_name) > 1
UNION ALL SELECT 'ticket_feed', CAST(delivery_id AS VARCHAR), 'delivery_id_unique', 'error' FROM ticket_feed
  GROUP BY delivery_id HAVING count(*) > 1
