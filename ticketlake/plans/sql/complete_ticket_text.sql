, said AS (
  SELECT DISTINCT *, lower(trim(regexp_replace(interaction_type, '[\s\x{00A0}]+', ' ', 'g'))) AS k FROM interactions
  WHERE regexp_replace(message, '[\s\x{00A0}]+', '', 'g') <> ''
),
resolution AS (
  SELECT ticket_id, reason FROM events WHERE status = 'Resolved'
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT l.ticket_id, l.subject, l.body, a.message AS answer, n.notes AS internal_notes,
  CASE WHEN s.status IN ('Resolved', 'Closed') AND regexp_replace(r.reason, '[\s\x{00A0}]+', '', 'g') <> '' THEN r.reason END AS resolution_summary
FROM latest l
JOIN state s USING (ticket_id)
LEFT JOIN (SELECT * FROM said WHERE k = 'reply' AND agent_code IS NOT NULL AND customer_facing
           QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY occurred_at DESC, interaction_id DESC) = 1) a USING (ticket_id)
LEFT JOIN (SELECT ticket_id, string_agg(message, chr(10) ORDER BY occurred_at, interaction_id) AS notes FROM said WHERE k = 'note' GROUP BY ticket_id) n USING (ticket_id)
LEFT JOIN resolution r USING (ticket_id)
