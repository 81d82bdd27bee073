SELECT r.ticket_id,
  CAST(round(CASE WHEN r.resolved_at >= r.created_at
                  THEN floor((wr.micros_before + CASE WHEN wr.workday THEN least(greatest(epoch_us(r.resolved_at) - epoch_us(date_trunc('day', r.resolved_at)) - 32400000000, 0), 28800000000) ELSE 0 END
                              - wc.micros_before - CASE WHEN wc.workday THEN least(greatest(epoch_us(r.created_at) - epoch_us(date_trunc('day', r.created_at)) - 32400000000, 0), 28800000000) ELSE 0 END)
                             / 1000000.0)
                  ELSE 0 END / 60.0, 2) AS DECIMAL(10,2)) AS business_minutes,
  CAST(round(CAST(trunc((epoch_us(r.resolved_at) - epoch_us(r.created_at)) / 1000000.0) AS BIGINT) / 60.0, 2) AS DECIMAL(10,2)) AS elapsed_minutes
FROM (SELECT ticket_id, created_at, resolved_at FROM state WHERE resolved_at IS NOT NULL) r
JOIN (
  SELECT d, workday,
         coalesce(sum(CASE WHEN workday THEN 28800000000 ELSE 0 END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS micros_before
  FROM (SELECT CAST(range AS DATE) AS d,
               isodow(CAST(range AS DATE)) <= 5
               AND CAST(range AS DATE) NOT IN (SELECT holiday_date FROM holidays WHERE calendar_code = 'XA') AS workday
        FROM range((SELECT least(min(CAST(created_at AS DATE)), min(CAST(resolved_at AS DATE))) FROM state WHERE resolved_at IS NOT NULL),
                   (SELECT greatest(max(CAST(created_at AS DATE)), max(CAST(resolved_at AS DATE))) FROM state WHERE resolved_at IS NOT NULL) + INTERVAL 1 DAY,
                   INTERVAL 1 DAY))
) wc ON wc.d = CAST(r.created_at AS DATE)
JOIN (
  SELECT d, workday,
         coalesce(sum(CASE WHEN workday THEN 28800000000 ELSE 0 END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS micros_before
  FROM (SELECT CAST(range AS DATE) AS d,
               isodow(CAST(range AS DATE)) <= 5
               AND CAST(range AS DATE) NOT IN (SELECT holiday_date FROM holidays WHERE calendar_code = 'XA') AS workday
        FROM range((SELECT least(min(CAST(created_at AS DATE)), min(CAST(resolved_at AS DATE))) FROM state WHERE resolved_at IS NOT NULL),
                   (SELECT greatest(max(CAST(created_at AS DATE)), max(CAST(resolved_at AS DATE))) FROM state WHERE resolved_at IS NOT NULL) + INTERVAL 1 DAY,
                   INTERVAL 1 DAY))
) wr ON wr.d = CAST(r.resolved_at AS DATE)
