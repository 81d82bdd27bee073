SELECT from_column, value, count(*) AS rows FROM (
  SELECT 'status_updates.ticket_id' AS from_column, CAST(ticket_id AS VARCHAR) AS value FROM status_updates
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_feed)
  UNION ALL SELECT 'interactions.ticket_id', CAST(ticket_id AS VARCHAR) FROM interactions
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_feed)
  UNION ALL SELECT 'status_updates.changed_by', changed_by FROM status_updates
    WHERE changed_by IS NOT NULL AND changed_by NOT IN (SELECT agent_code FROM agents)
  UNION ALL SELECT 'interactions.agent_code', agent_code FROM interactions
    WHERE agent_code IS NOT NULL AND agent_code NOT IN (SELECT agent_code FROM agents)
  UNION ALL SELECT 'ticket_feed.portal_user_id', portal_user_id FROM ticket_feed
    WHERE portal_user_id IS NOT NULL AND portal_user_id NOT IN (SELECT user_id FROM portal_users)
) GROUP BY from_column, value
