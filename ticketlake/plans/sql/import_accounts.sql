SELECT request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY requested_at, request_id) END AS account_id
FROM (
  SELECT r.request_id, r.requested_at,
    CASE WHEN r.username IS NULL OR length(r.username) < 5 THEN 'username_too_short'
         WHEN r.email IS NULL OR NOT contains(r.email, '@') THEN 'invalid_email'
         WHEN (r.requested_at, r.request_id) <> (f.requested_at, f.request_id) THEN 'email_taken' END AS reason
  FROM signup_requests r
  LEFT JOIN (SELECT email, requested_at, request_id FROM signup_requests
             WHERE username IS NOT NULL AND length(username) >= 5 AND email IS NOT NULL AND contains(email, '@')
             QUALIFY row_number() OVER (PARTITION BY email ORDER BY requested_at, request_id) = 1) f USING (email))
