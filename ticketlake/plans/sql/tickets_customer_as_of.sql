SELECT t.ticket_id, t.user_id, t.created_at, v.version, v.email AS email_as_of, v.segment AS segment_as_of,
  v.city AS city_as_of
FROM (SELECT s.ticket_id, sb.user_id, s.created_at FROM state s JOIN submitter sb USING (ticket_id)
      WHERE sb.user_id IN (SELECT user_id FROM portal_users)) t
LEFT JOIN (SELECT user_id, email, segment, city, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY updated_at) AS INTEGER) AS version
  FROM (SELECT *, lag(email) OVER w AS p_email, lag(segment) OVER w AS p_segment, lag(city) OVER w AS p_city,
               lag(company) OVER w AS p_company, lag(user_id) OVER w AS p_user
        FROM (SELECT DISTINCT user_id, email, segment, city, company, timezone('UTC', updated_at) AS updated_at FROM portal_users)
        WINDOW w AS (PARTITION BY user_id ORDER BY updated_at))
  WHERE p_user IS NULL OR email IS DISTINCT FROM p_email OR segment IS DISTINCT FROM p_segment
        OR city IS DISTINCT FROM p_city OR company IS DISTINCT FROM p_company) v
  ON v.user_id = t.user_id AND v.valid_from <= t.created_at AND (v.valid_to IS NULL OR t.created_at < v.valid_to)
