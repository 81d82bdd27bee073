SELECT ticket_id, created_text, created_at, created_at IS NOT NULL AS created_parsed FROM (
  SELECT ticket_id, created_text,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(s, '%d/%m/%Y %H:%M')
         WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_full_match(s, '\d{1,12}') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(s AS BIGINT))
    END AS created_at
  FROM (SELECT ticket_id, created_text, regexp_replace(created_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s FROM latest))
