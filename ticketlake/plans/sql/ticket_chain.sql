-- Ticket-grain tables derived from the raw tables, as DuckDB CTEs.
-- Timestamps are read as UTC wall-clock TIMESTAMP values.
feed AS (
  SELECT delivery_id, ticket_id, source, timezone('UTC', received_at) AS received_at, created_text, subject, body,
         priority_text, category_text, product_text, from_email, from_name, portal_user_id, api_user_id,
         api_user_email, api_user_name, department, location, tags, payload
  FROM ticket_feed
),
latest AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
status_alias AS (
  SELECT term, min(label) AS label FROM lexicon WHERE kind = 'status_alias' GROUP BY term
),
updates AS (
  SELECT DISTINCT update_id, ticket_id, status AS raw_status, changed_by, timezone('UTC', changed_at) AS changed_at,
         timezone('UTC', received_at) AS received_at, reason, csat
  FROM status_updates
),
mapped AS (
  SELECT u.*, a.label AS status
  FROM updates u
  LEFT JOIN status_alias a
    ON lower(trim(regexp_replace(u.raw_status, '[\s\x{00A0}]+', ' ', 'g'))) = a.term
),
events AS (
  SELECT *,
         lag(status) OVER (PARTITION BY ticket_id ORDER BY changed_at, update_id) AS previous_status,
         row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) AS rn_last,
         row_number() OVER (PARTITION BY ticket_id, (status = 'In Progress' AND changed_by IS NOT NULL)
                            ORDER BY changed_at, update_id) AS rn_agent
  FROM mapped WHERE status IS NOT NULL
),
summary AS (
  SELECT ticket_id,
         min(changed_at) FILTER (WHERE status = 'New') AS first_new_at,
         max(CASE WHEN rn_last = 1 THEN status END) AS last_status,
         max(changed_at) FILTER (WHERE status = 'Resolved') AS last_resolved_at,
         max(changed_at) FILTER (WHERE status = 'Closed') AS last_closed_at,
         max(CASE WHEN rn_agent = 1 AND status = 'In Progress' AND changed_by IS NOT NULL THEN changed_by END) AS agent_code,
         count(*) FILTER (WHERE status IN ('New', 'In Progress')
                          AND previous_status IN ('Resolved', 'Closed', 'Cancelled')) AS reopened_count,
         max(changed_at) AS max_changed_at
  FROM events GROUP BY ticket_id
),
state AS (
  SELECT t.ticket_id,
         coalesce(s.first_new_at, t.first_received_at) AS created_at,
         coalesce(s.last_status, 'New') AS status,
         CASE WHEN coalesce(s.last_status, 'New') IN ('Resolved', 'Closed') THEN s.last_resolved_at END AS resolved_at,
         CASE WHEN coalesce(s.last_status, 'New') = 'Closed' THEN s.last_closed_at END AS closed_at,
         s.agent_code,
         CAST(coalesce(s.reopened_count, 0) AS INTEGER) AS reopened_count,
         coalesce(s.max_changed_at, s.first_new_at, t.first_received_at) AS last_changed_at
  FROM (SELECT ticket_id, min(received_at) AS first_received_at FROM feed GROUP BY ticket_id) t
  LEFT JOIN summary s USING (ticket_id)
),
users_now AS (
  SELECT * FROM portal_users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
),
users_by_email AS (
  SELECT lower(trim(email)) AS em, min(user_id) AS user_id FROM users_now GROUP BY 1
),
submitter AS (
  SELECT l.ticket_id, l.source,
    CASE WHEN l.source = 'email' THEN eu.user_id
         WHEN l.source = 'web_portal' AND pu.user_id IS NOT NULL THEN pu.user_id
         WHEN l.source = 'api' THEN l.api_user_id ELSE 'UNKNOWN' END AS user_id,
    CASE WHEN l.source = 'email' THEN lower(trim(l.from_email))
         WHEN l.source = 'web_portal' AND pu.user_id IS NOT NULL THEN lower(trim(pu.email))
         WHEN l.source = 'api' THEN lower(trim(l.api_user_email)) ELSE 'unknown@system.com' END AS email,
    CASE WHEN l.source = 'email' THEN trim(l.from_name)
         WHEN l.source = 'web_portal' AND pu.user_id IS NOT NULL THEN concat_ws(' ', pu.first_name, pu.last_name)
         WHEN l.source = 'api' THEN l.api_user_name ELSE 'Unknown User' END AS name,
    CASE WHEN l.source = 'email' THEN (CASE WHEN eu.user_id IS NOT NULL THEN eu.department ELSE 'Unknown' END)
         WHEN l.source = 'web_portal' AND pu.user_id IS NOT NULL THEN pu.department
         WHEN l.source = 'api' THEN coalesce(l.department, 'Unknown') ELSE 'Unknown' END AS department,
    CASE WHEN l.source = 'email' THEN (CASE WHEN eu.user_id IS NOT NULL THEN eu.city ELSE 'Unknown' END)
         WHEN l.source = 'web_portal' AND pu.user_id IS NOT NULL THEN pu.city
         WHEN l.source = 'api' THEN coalesce(l.location, 'Unknown') ELSE 'Unknown' END AS location
  FROM latest l
  LEFT JOIN users_by_email be ON l.source = 'email' AND lower(trim(l.from_email)) = be.em
  LEFT JOIN users_now eu ON eu.user_id = be.user_id
  LEFT JOIN users_now pu ON l.source = 'web_portal' AND pu.user_id = l.portal_user_id
),
priority AS (
  SELECT l.ticket_id, l.priority_text,
         coalesce(a.label, 'Medium') AS priority_name,
         CASE coalesce(a.label, 'Medium') WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
              WHEN 'Low' THEN 4 WHEN 'Very Low' THEN 5 END AS priority_level,
         a.label IS NULL AS defaulted
  FROM latest l
  LEFT JOIN (SELECT term, min(label) AS label FROM lexicon WHERE kind = 'priority_alias' GROUP BY term) a
    ON lower(trim(regexp_replace(l.priority_text, '[\s\x{00A0}]+', ' ', 'g'))) = a.term
),
category AS (
  SELECT l.ticket_id, c.category_key, c.category_name
  FROM latest l
  LEFT JOIN (SELECT lower(category_name) AS cname, min(category_key) AS category_key
             FROM category_tree WHERE active_flag GROUP BY 1) m
    ON lower(trim(regexp_replace(l.category_text, '[\s\x{00A0}]+', ' ', 'g'))) = m.cname
  LEFT JOIN category_tree c ON c.category_key = m.category_key
),
body_tokens AS (
  SELECT ticket_id, lower(unnest(regexp_extract_all(coalesce(body, ''), '\p{L}+'))) AS token FROM latest
),
language AS (
  SELECT l.ticket_id, coalesce(b.lang, 'und') AS language_code, CAST(coalesce(b.hits, 0) AS INTEGER) AS hits
  FROM latest l
  LEFT JOIN (
    SELECT ticket_id, lang, hits FROM (
      SELECT t.ticket_id, s.lang, count(*) AS hits
      FROM body_tokens t JOIN (SELECT DISTINCT term, lang FROM lexicon WHERE kind = 'stopword') s ON s.term = t.token
      GROUP BY t.ticket_id, s.lang)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY hits DESC, lang) = 1
  ) b USING (ticket_id)
),
first_response AS (
  SELECT ticket_id, min(timezone('UTC', occurred_at)) AS first_response_at
  FROM (SELECT DISTINCT * FROM interactions)
  WHERE lower(trim(regexp_replace(interaction_type, '[\s\x{00A0}]+', ' ', 'g'))) = 'reply'
    AND agent_code IS NOT NULL AND customer_facing
  GROUP BY ticket_id
),
spans AS (
  SELECT s.ticket_id, f.first_response_at,
         CAST(trunc((epoch_us(f.first_response_at) - epoch_us(s.created_at)) / 1000000.0) AS BIGINT) AS first_secs,
         CAST(trunc((epoch_us(s.resolved_at) - epoch_us(s.created_at)) / 1000000.0) AS BIGINT) AS resolution_secs
  FROM state s LEFT JOIN first_response f USING (ticket_id)
),
durations AS (
  SELECT ticket_id, first_response_at,
         CAST(round(first_secs / 60.0, 2) AS DECIMAL(10,2)) AS first_response_minutes,
         CAST(round(resolution_secs / 60.0, 2) AS DECIMAL(10,2)) AS resolution_minutes,
         CAST(sign(first_secs) * ((abs(first_secs) * 100 + 1800) // 3600) / 100.0 AS DECIMAL(8,2)) AS first_response_hours,
         CAST(sign(resolution_secs) * ((abs(resolution_secs) * 100 + 1800) // 3600) / 100.0 AS DECIMAL(8,2)) AS resolution_hours
  FROM spans
),
segments AS (
  SELECT sb.ticket_id, coalesce(u.segment, 'Standard') AS segment_name
  FROM submitter sb LEFT JOIN users_now u ON u.user_id = sb.user_id
),
sla AS (
  SELECT s.ticket_id, p.priority_name, g.segment_name,
         coalesce(sp.policy_id, fp.policy_id) AS policy_id,
         coalesce(sp.resolution_hours, fp.resolution_hours) AS resolution_hours,
         coalesce(sp.response_hours, fp.response_hours) AS response_hours,
         s.created_at + to_microseconds(CAST(coalesce(sp.resolution_hours, fp.resolution_hours) * 3600000000 AS BIGINT)) AS deadline,
         s.status, s.resolved_at
  FROM state s
  LEFT JOIN priority p USING (ticket_id)
  LEFT JOIN segments g USING (ticket_id)
  LEFT JOIN (SELECT * FROM sla_policies WHERE segment_name IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY priority_name, segment_name ORDER BY policy_id) = 1) sp
    ON sp.priority_name = p.priority_name AND sp.segment_name = g.segment_name
  LEFT JOIN (SELECT * FROM sla_policies WHERE segment_name IS NULL
             QUALIFY row_number() OVER (PARTITION BY priority_name ORDER BY policy_id) = 1) fp
    ON fp.priority_name = p.priority_name
),
sla_flag AS (
  SELECT ticket_id, priority_name, segment_name, policy_id, resolution_hours, response_hours, deadline,
         CASE WHEN status = 'Cancelled' THEN NULL
              ELSE coalesce(resolved_at, TIMESTAMP '2026-01-24 12:00:00') > deadline END AS breached
  FROM sla
),
csat AS (
  SELECT ticket_id, csat FROM updates WHERE csat BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
),
sentiment AS (
  SELECT l.ticket_id, CAST(count(w.label) FILTER (WHERE w.label = 'positive') AS INTEGER) AS positive_hits,
         CAST(count(w.label) FILTER (WHERE w.label = 'negative') AS INTEGER) AS negative_hits
  FROM latest l
  LEFT JOIN body_tokens t USING (ticket_id)
  LEFT JOIN (SELECT DISTINCT term, label FROM lexicon WHERE kind = 'sentiment') w ON w.term = t.token
  GROUP BY l.ticket_id
),
sentiment_score AS (
  SELECT ticket_id, positive_hits, negative_hits,
         CAST(CASE WHEN positive_hits + negative_hits = 0 THEN 0
              ELSE sign(positive_hits - negative_hits)
                   * ((abs(positive_hits - negative_hits) * 200 + (positive_hits + negative_hits))
                      // (2 * (positive_hits + negative_hits))) / 100.0 END AS DECIMAL(3,2)) AS sentiment_score
  FROM sentiment
),
subject_tokens AS (
  SELECT ticket_id, list_transform(regexp_extract_all(coalesce(subject, ''), '\p{L}+'), lambda t: lower(t)) AS toks
  FROM latest
),
product AS (
  SELECT l.ticket_id, m.product_key, m.product_name
  FROM latest l
  LEFT JOIN (
    SELECT s.ticket_id, p.product_key, p.product_name FROM subject_tokens s
    JOIN (SELECT product_key, product_name,
                 list_transform(regexp_extract_all(product_name, '\p{L}+'), lambda t: lower(t)) AS ptoks
          FROM product_catalog) p
      ON len(p.ptoks) > 0
     AND (' ' || array_to_string(s.toks, ' ') || ' ') LIKE ('% ' || array_to_string(p.ptoks, ' ') || ' %')
    QUALIFY row_number() OVER (PARTITION BY s.ticket_id ORDER BY len(p.ptoks) DESC, p.product_key) = 1
  ) m USING (ticket_id)
),
tag_elements AS (
  SELECT ticket_id, lower(trim(regexp_replace(tag, '[\s\x{00A0}]+', ' ', 'g'))) AS tag_name, pos
  FROM (SELECT ticket_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM latest WHERE tags IS NOT NULL)
),
known_tags AS (
  SELECT tag_name, row_number() OVER (ORDER BY tag_name) AS tag_key
  FROM (SELECT DISTINCT lower(term) AS tag_name FROM lexicon WHERE kind = 'tag')
),
all_tags AS (
  SELECT tag_key, tag_name, false AS is_new FROM known_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_key), 0) FROM known_tags) + row_number() OVER (ORDER BY tag_name), tag_name, true
  FROM (SELECT DISTINCT tag_name FROM tag_elements WHERE tag_name <> ''
        EXCEPT SELECT tag_name FROM known_tags)
),
bridge AS (
  SELECT b.ticket_id, a.tag_key, b.tag_name,
         CAST(row_number() OVER (PARTITION BY b.ticket_id ORDER BY b.pos) AS INTEGER) AS tag_order
  FROM (SELECT ticket_id, tag_name, min(pos) AS pos FROM tag_elements WHERE tag_name <> '' GROUP BY 1, 2) b
  LEFT JOIN all_tags a USING (tag_name)
),
flags AS (
  SELECT delivery_id, ticket_id,
    CASE WHEN (subject IS NULL OR regexp_replace(subject, '[\s\x{00A0}]+', '', 'g') = '')
              AND (body IS NULL OR regexp_replace(body, '[\s\x{00A0}]+', '', 'g') = '') THEN 'missing_subject_and_body'
         WHEN source = 'api' AND payload IS NOT NULL AND regexp_replace(payload, '[\s\x{00A0}]+', '', 'g') <> ''
              AND NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
              THEN 'unparseable_payload'
    END AS reason
  FROM feed
),
loadable AS (
  SELECT l.* FROM latest l
  WHERE (SELECT f.reason FROM flags f WHERE f.delivery_id = l.delivery_id LIMIT 1) IS NULL
),
fact AS (
  SELECT l.ticket_id, l.source, s.created_at, s.status, s.resolved_at, s.closed_at, s.agent_code, s.reopened_count,
         sb.user_id AS submitter_user_id, sb.email AS submitter_email, sb.name AS submitter_name,
         p.priority_name, p.priority_level, c.category_key, c.category_name, lg.language_code,
         d.resolution_minutes, d.first_response_minutes, f.breached, f.segment_name, cs.csat, l.subject
  FROM loadable l
  JOIN state s USING (ticket_id)
  LEFT JOIN submitter sb USING (ticket_id)
  LEFT JOIN priority p USING (ticket_id)
  LEFT JOIN category c USING (ticket_id)
  LEFT JOIN language lg USING (ticket_id)
  LEFT JOIN durations d USING (ticket_id)
  LEFT JOIN sla_flag f USING (ticket_id)
  LEFT JOIN csat cs USING (ticket_id)
),
walk AS (
  SELECT category_key AS start_key, category_key AS at_key, parent_key AS at_parent,
         [category_key] AS visited, [category_name] AS names
  FROM category_tree
  UNION ALL
  SELECT w.start_key, t.category_key, t.parent_key, list_append(w.visited, t.category_key), list_append(w.names, t.category_name)
  FROM walk w JOIN category_tree t ON t.category_key = w.at_parent
  WHERE NOT list_contains(w.visited, t.category_key)
),
walk_last AS (
  SELECT start_key, at_key, at_parent, visited, names FROM walk
  QUALIFY row_number() OVER (PARTITION BY start_key ORDER BY len(visited) DESC) = 1
)
