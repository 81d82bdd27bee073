SELECT grain, bucket, count(*) AS tickets, count(*) FILTER (WHERE breached = true) AS breaches, CAST(CAST((20000 * count(*) FILTER (WHERE breached = false) + count(*)) // nullif(2 * count(*), 0) AS DECIMAL(18,0)) / 100.0 AS DECIMAL(5,2)) AS compliance
FROM (SELECT 'all' AS grain, CAST(NULL AS VARCHAR) AS bucket, breached FROM fact
      UNION ALL SELECT 'segment', segment_name, breached FROM fact
      UNION ALL SELECT 'team', a.team, f.breached FROM fact f LEFT JOIN agents a ON a.agent_code = f.agent_code
      UNION ALL SELECT 'month', strftime(created_at, '%Y-%m'), breached FROM fact) GROUP BY grain, bucket
