SELECT 'ticket_feed' AS table_name, r.source_rows, r.source_rows - r.distinct_rows AS replayed, q.quarantined,
  q.superseded, q.loaded,
  r.source_rows = (r.source_rows - r.distinct_rows) + q.quarantined + q.superseded + q.loaded AS balanced
FROM (SELECT count(*) AS source_rows, count(DISTINCT delivery_id) AS distinct_rows FROM feed) r,
     (SELECT count(*) FILTER (WHERE quarantined) AS quarantined,
             count(*) FILTER (WHERE NOT quarantined AND NOT is_latest) AS superseded,
             count(*) FILTER (WHERE NOT quarantined AND is_latest) AS loaded
      FROM (SELECT d.delivery_id, d.quarantined, d.delivery_id IN (SELECT delivery_id FROM latest) AS is_latest
            FROM (SELECT DISTINCT delivery_id, reason IS NOT NULL AS quarantined FROM flags) d)) q
