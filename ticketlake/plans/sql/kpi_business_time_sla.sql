, workdays AS (
  SELECT range AS d FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY)
  WHERE isodow(range) <= 5 AND CAST(range AS DATE) NOT IN (SELECT holiday_date FROM holidays WHERE calendar_code = 'XA')
),
spent AS (
  SELECT s.policy_id, s.resolution_hours, f.status, f.ticket_id,
         coalesce(sum(greatest(0, epoch_us(least(coalesce(f.resolved_at, TIMESTAMP '2026-01-24 12:00:00'), w.d + INTERVAL 17 HOUR))
                                  - epoch_us(greatest(f.created_at, w.d + INTERVAL 9 HOUR)))), 0) AS micros
  FROM fact f JOIN sla_flag s USING (ticket_id)
  LEFT JOIN workdays w ON w.d BETWEEN date_trunc('day', f.created_at) AND coalesce(f.resolved_at, TIMESTAMP '2026-01-24 12:00:00')
  GROUP BY ALL
)
SELECT p.policy_id, p.priority_name, p.segment_name, count(s.ticket_id) AS tickets,
  count(*) FILTER (WHERE s.status <> 'Cancelled' AND s.micros > p.resolution_hours * 3600000000) AS breaches,
  CAST(round(100.0 * count(*) FILTER (WHERE s.status <> 'Cancelled' AND s.micros <= p.resolution_hours * 3600000000)
             / nullif(count(s.ticket_id), 0), 2) AS DECIMAL(5,2)) AS compliance
FROM sla_policies p LEFT JOIN spent s ON s.policy_id = p.policy_id
WHERE p.business_hours_only GROUP BY 1, 2, 3
