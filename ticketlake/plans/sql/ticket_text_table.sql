SELECT ticket_id, subject, body, CAST(length(subject) AS INTEGER) AS subject_chars,
  CAST(length(body) AS INTEGER) AS body_chars FROM latest
