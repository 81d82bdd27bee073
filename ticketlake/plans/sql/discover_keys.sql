SELECT * FROM (WITH vals AS (
SELECT 'ticket_feed.delivery_id' AS col, 'bigint' AS dtype, CAST(delivery_id AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.ticket_id' AS col, 'bigint' AS dtype, CAST(ticket_id AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.source' AS col, 'string' AS dtype, CAST(source AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.received_at' AS col, 'timestamp' AS dtype, strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f') AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.created_text' AS col, 'string' AS dtype, CAST(created_text AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.subject' AS col, 'string' AS dtype, CAST(subject AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.body' AS col, 'string' AS dtype, CAST(body AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.priority_text' AS col, 'string' AS dtype, CAST(priority_text AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.category_text' AS col, 'string' AS dtype, CAST(category_text AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.product_text' AS col, 'string' AS dtype, CAST(product_text AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.from_email' AS col, 'string' AS dtype, CAST(from_email AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.from_name' AS col, 'string' AS dtype, CAST(from_name AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.portal_user_id' AS col, 'string' AS dtype, CAST(portal_user_id AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.api_user_id' AS col, 'string' AS dtype, CAST(api_user_id AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.api_user_email' AS col, 'string' AS dtype, CAST(api_user_email AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.api_user_name' AS col, 'string' AS dtype, CAST(api_user_name AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.department' AS col, 'string' AS dtype, CAST(department AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.location' AS col, 'string' AS dtype, CAST(location AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'ticket_feed.payload' AS col, 'string' AS dtype, CAST(payload AS VARCHAR) AS value FROM ticket_feed
UNION ALL
SELECT 'status_updates.update_id' AS col, 'bigint' AS dtype, CAST(update_id AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'status_updates.ticket_id' AS col, 'bigint' AS dtype, CAST(ticket_id AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'status_updates.status' AS col, 'string' AS dtype, CAST(status AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'status_updates.changed_by' AS col, 'string' AS dtype, CAST(changed_by AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'status_updates.changed_at' AS col, 'timestamp' AS dtype, strftime(timezone('UTC', changed_at), '%Y-%m-%d %H:%M:%S.%f') AS value FROM status_updates
UNION ALL
SELECT 'status_updates.received_at' AS col, 'timestamp' AS dtype, strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f') AS value FROM status_updates
UNION ALL
SELECT 'status_updates.reason' AS col, 'string' AS dtype, CAST(reason AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'status_updates.csat' AS col, 'int' AS dtype, CAST(csat AS VARCHAR) AS value FROM status_updates
UNION ALL
SELECT 'interactions.interaction_id' AS col, 'bigint' AS dtype, CAST(interaction_id AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.ticket_id' AS col, 'bigint' AS dtype, CAST(ticket_id AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.agent_code' AS col, 'string' AS dtype, CAST(agent_code AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.interaction_type' AS col, 'string' AS dtype, CAST(interaction_type AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.channel' AS col, 'string' AS dtype, CAST(channel AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.message' AS col, 'string' AS dtype, CAST(message AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.occurred_at' AS col, 'timestamp' AS dtype, strftime(timezone('UTC', occurred_at), '%Y-%m-%d %H:%M:%S.%f') AS value FROM interactions
UNION ALL
SELECT 'interactions.duration_seconds' AS col, 'int' AS dtype, CAST(duration_seconds AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'interactions.customer_facing' AS col, 'boolean' AS dtype, CAST(customer_facing AS VARCHAR) AS value FROM interactions
UNION ALL
SELECT 'agents.agent_code' AS col, 'string' AS dtype, CAST(agent_code AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.agent_name' AS col, 'string' AS dtype, CAST(agent_name AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.email' AS col, 'string' AS dtype, CAST(email AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.team' AS col, 'string' AS dtype, CAST(team AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.skill_level' AS col, 'string' AS dtype, CAST(skill_level AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.hire_date' AS col, 'date' AS dtype, strftime(hire_date, '%Y-%m-%d') AS value FROM agents
UNION ALL
SELECT 'agents.is_active' AS col, 'boolean' AS dtype, CAST(is_active AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'agents.city' AS col, 'string' AS dtype, CAST(city AS VARCHAR) AS value FROM agents
UNION ALL
SELECT 'portal_users.user_id' AS col, 'string' AS dtype, CAST(user_id AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.email' AS col, 'string' AS dtype, CAST(email AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.first_name' AS col, 'string' AS dtype, CAST(first_name AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.last_name' AS col, 'string' AS dtype, CAST(last_name AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.department' AS col, 'string' AS dtype, CAST(department AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.city' AS col, 'string' AS dtype, CAST(city AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.company' AS col, 'string' AS dtype, CAST(company AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.segment' AS col, 'string' AS dtype, CAST(segment AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.industry' AS col, 'string' AS dtype, CAST(industry AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.phone' AS col, 'string' AS dtype, CAST(phone AS VARCHAR) AS value FROM portal_users
UNION ALL
SELECT 'portal_users.updated_at' AS col, 'timestamp' AS dtype, strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') AS value FROM portal_users
UNION ALL
SELECT 'category_tree.category_key' AS col, 'int' AS dtype, CAST(category_key AS VARCHAR) AS value FROM category_tree
UNION ALL
SELECT 'category_tree.category_name' AS col, 'string' AS dtype, CAST(category_name AS VARCHAR) AS value FROM category_tree
UNION ALL
SELECT 'category_tree.parent_key' AS col, 'int' AS dtype, CAST(parent_key AS VARCHAR) AS value FROM category_tree
UNION ALL
SELECT 'category_tree.queue_name' AS col, 'string' AS dtype, CAST(queue_name AS VARCHAR) AS value FROM category_tree
UNION ALL
SELECT 'category_tree.active_flag' AS col, 'boolean' AS dtype, CAST(active_flag AS VARCHAR) AS value FROM category_tree
UNION ALL
SELECT 'product_catalog.product_key' AS col, 'int' AS dtype, CAST(product_key AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.product_code' AS col, 'string' AS dtype, CAST(product_code AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.product_name' AS col, 'string' AS dtype, CAST(product_name AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.product_version' AS col, 'string' AS dtype, CAST(product_version AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.product_category' AS col, 'string' AS dtype, CAST(product_category AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.product_status' AS col, 'string' AS dtype, CAST(product_status AS VARCHAR) AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.release_date' AS col, 'date' AS dtype, strftime(release_date, '%Y-%m-%d') AS value FROM product_catalog
UNION ALL
SELECT 'product_catalog.end_of_life_date' AS col, 'date' AS dtype, strftime(end_of_life_date, '%Y-%m-%d') AS value FROM product_catalog
),
cols AS (SELECT col, dtype, count(value) AS non_null, count(*) = count(value) AND count(DISTINCT value) = count(*) AS is_key FROM vals GROUP BY col, dtype)
SELECT kind, from_column, key_column, coverage FROM (
  SELECT 'primary' AS kind, CAST(NULL AS VARCHAR) AS from_column, col AS key_column, 1.0 AS coverage FROM cols WHERE is_key
  UNION ALL
  SELECT 'foreign', a.col, k.col, 1.0
  FROM cols a JOIN cols k ON k.is_key AND k.dtype = a.dtype AND k.col <> a.col
  WHERE a.non_null > 0
    AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT value FROM vals v WHERE v.col = a.col AND v.value IS NOT NULL) x
                    WHERE x.value NOT IN (SELECT value FROM vals w WHERE w.col = k.col))))
