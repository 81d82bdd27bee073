SELECT 'delivery_id' AS column_name, count(*) AS rows, count(*) - count(delivery_id) AS nulls, count(DISTINCT delivery_id) AS distinct_values, CAST(min(delivery_id) AS VARCHAR) AS min_value, CAST(max(delivery_id) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'ticket_id' AS column_name, count(*) AS rows, count(*) - count(ticket_id) AS nulls, count(DISTINCT ticket_id) AS distinct_values, CAST(min(ticket_id) AS VARCHAR) AS min_value, CAST(max(ticket_id) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, count(DISTINCT source) AS distinct_values, min(source) AS min_value, max(source) AS max_value, avg(length(source)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS rows, count(*) - count(received_at) AS nulls, count(DISTINCT received_at) AS distinct_values, strftime(min(timezone('UTC', received_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(timezone('UTC', received_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value, CAST(NULL AS DOUBLE) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'created_text' AS column_name, count(*) AS rows, count(*) - count(created_text) AS nulls, count(DISTINCT created_text) AS distinct_values, min(created_text) AS min_value, max(created_text) AS max_value, avg(length(created_text)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'subject' AS column_name, count(*) AS rows, count(*) - count(subject) AS nulls, count(DISTINCT subject) AS distinct_values, min(subject) AS min_value, max(subject) AS max_value, avg(length(subject)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'body' AS column_name, count(*) AS rows, count(*) - count(body) AS nulls, count(DISTINCT body) AS distinct_values, min(body) AS min_value, max(body) AS max_value, avg(length(body)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'priority_text' AS column_name, count(*) AS rows, count(*) - count(priority_text) AS nulls, count(DISTINCT priority_text) AS distinct_values, min(priority_text) AS min_value, max(priority_text) AS max_value, avg(length(priority_text)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'category_text' AS column_name, count(*) AS rows, count(*) - count(category_text) AS nulls, count(DISTINCT category_text) AS distinct_values, min(category_text) AS min_value, max(category_text) AS max_value, avg(length(category_text)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'product_text' AS column_name, count(*) AS rows, count(*) - count(product_text) AS nulls, count(DISTINCT product_text) AS distinct_values, min(product_text) AS min_value, max(product_text) AS max_value, avg(length(product_text)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'from_email' AS column_name, count(*) AS rows, count(*) - count(from_email) AS nulls, count(DISTINCT from_email) AS distinct_values, min(from_email) AS min_value, max(from_email) AS max_value, avg(length(from_email)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'from_name' AS column_name, count(*) AS rows, count(*) - count(from_name) AS nulls, count(DISTINCT from_name) AS distinct_values, min(from_name) AS min_value, max(from_name) AS max_value, avg(length(from_name)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'portal_user_id' AS column_name, count(*) AS rows, count(*) - count(portal_user_id) AS nulls, count(DISTINCT portal_user_id) AS distinct_values, min(portal_user_id) AS min_value, max(portal_user_id) AS max_value, avg(length(portal_user_id)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'api_user_id' AS column_name, count(*) AS rows, count(*) - count(api_user_id) AS nulls, count(DISTINCT api_user_id) AS distinct_values, min(api_user_id) AS min_value, max(api_user_id) AS max_value, avg(length(api_user_id)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'api_user_email' AS column_name, count(*) AS rows, count(*) - count(api_user_email) AS nulls, count(DISTINCT api_user_email) AS distinct_values, min(api_user_email) AS min_value, max(api_user_email) AS max_value, avg(length(api_user_email)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'api_user_name' AS column_name, count(*) AS rows, count(*) - count(api_user_name) AS nulls, count(DISTINCT api_user_name) AS distinct_values, min(api_user_name) AS min_value, max(api_user_name) AS max_value, avg(length(api_user_name)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'department' AS column_name, count(*) AS rows, count(*) - count(department) AS nulls, count(DISTINCT department) AS distinct_values, min(department) AS min_value, max(department) AS max_value, avg(length(department)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, count(DISTINCT location) AS distinct_values, min(location) AS min_value, max(location) AS max_value, avg(length(location)) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'tags' AS column_name, count(*) AS rows, count(*) - count(tags) AS nulls, count(DISTINCT to_json(tags)) AS distinct_values, CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_length FROM ticket_feed
UNION ALL
SELECT 'payload' AS column_name, count(*) AS rows, count(*) - count(payload) AS nulls, count(DISTINCT payload) AS distinct_values, min(payload) AS min_value, max(payload) AS max_value, avg(length(payload)) AS mean_length FROM ticket_feed
