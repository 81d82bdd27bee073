SELECT ticket_id,
  CAST(coalesce(len(regexp_extract_all(subject, '[^\s\x{00A0}]+')), 0) AS INTEGER) AS word_count_subject,
  CAST(coalesce(len(regexp_extract_all(body, '[^\s\x{00A0}]+')), 0) AS INTEGER) AS word_count_body
FROM latest
