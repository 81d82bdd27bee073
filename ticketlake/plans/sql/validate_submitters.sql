SELECT i.ticket_id,
  CASE WHEN f.ticket_id IS NULL THEN 'ticket_missing'
       WHEN f.submitter_email IS NULL OR f.submitter_email = '' THEN 'email_empty'
       WHEN c.email IS NULL THEN 'customer_key_unset' END AS error,
  CASE WHEN f.ticket_id IS NULL OR f.submitter_email IS NULL OR f.submitter_email = '' OR c.email IS NULL
       THEN CAST([] AS VARCHAR[])
       ELSE list_filter([CASE WHEN f.submitter_user_id IS NULL OR f.submitter_user_id = '' THEN 'user_id_empty' END],
                        lambda x: x IS NOT NULL) END AS warnings,
  NOT (f.ticket_id IS NULL OR f.submitter_email IS NULL OR f.submitter_email = '' OR c.email IS NULL) AS is_valid
FROM (SELECT DISTINCT ticket_id FROM status_updates) i
LEFT JOIN fact f USING (ticket_id)
LEFT JOIN (SELECT DISTINCT email FROM submitter WHERE email IS NOT NULL AND email <> 'unknown@system.com') c
  ON c.email = f.submitter_email
