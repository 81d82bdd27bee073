SELECT delivery_id, ticket_id,
  CASE WHEN v THEN json_extract_string(payload, '$.title') END AS title,
  CASE WHEN v THEN json_extract_string(payload, '$.priority') END AS priority,
  CASE WHEN v THEN json_extract_string(payload, '$.custom.order_ref') END AS order_ref,
  CASE WHEN v THEN json_extract_string(payload, '$.custom.device') END AS device,
  v AS payload_valid
FROM (SELECT DISTINCT delivery_id, ticket_id, payload,
        coalesce(payload IS NOT NULL AND regexp_replace(payload, '[\s\x{00A0}]+', '', 'g') <> ''
                 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS v
      FROM feed WHERE source = 'api')
