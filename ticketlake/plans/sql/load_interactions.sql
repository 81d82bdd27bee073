SELECT ticket_id,
  count(*) FILTER (WHERE k = 'reply' AND agent_code IS NOT NULL) AS response_count,
  count(*) FILTER (WHERE k = 'reply' AND agent_code IS NULL) AS customer_messages,
  bool_or(k = 'escalation') AS escalated_flag,
  count(*) FILTER (WHERE k = 'note') AS notes,
  CAST(coalesce(sum(duration_seconds) FILTER (WHERE duration_seconds >= 0), 0) AS BIGINT) AS total_seconds,
  min(timezone('UTC', occurred_at)) AS first_interaction_at
FROM (SELECT *, lower(trim(regexp_replace(interaction_type, '[\s\x{00A0}]+', ' ', 'g'))) AS k FROM (SELECT DISTINCT * FROM interactions)) GROUP BY ticket_id
