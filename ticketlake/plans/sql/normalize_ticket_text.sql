SELECT ticket_id, nullif(trim(regexp_replace(subject, '[\s\x{00A0}]+', ' ', 'g')), '') AS subject_clean, nullif(trim(regexp_replace(body, '[\s\x{00A0}]+', ' ', 'g')), '') AS body_clean,
  lower(nullif(trim(regexp_replace(subject, '[\s\x{00A0}]+', ' ', 'g')), '')) AS subject_lower, lower(nullif(trim(regexp_replace(body, '[\s\x{00A0}]+', ' ', 'g')), '')) AS body_lower FROM latest
