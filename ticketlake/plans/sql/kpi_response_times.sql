SELECT grain, bucket, count(*) AS tickets, avg(CAST(first_response_minutes AS DOUBLE)) AS avg_first_response_minutes,
  avg(CAST(resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours
FROM (SELECT 'all' AS grain, CAST(NULL AS VARCHAR) AS bucket, first_response_minutes, resolution_minutes FROM fact
      UNION ALL SELECT 'priority', priority_name, first_response_minutes, resolution_minutes FROM fact
      UNION ALL SELECT 'team', a.team, f.first_response_minutes, f.resolution_minutes FROM fact f LEFT JOIN agents a ON a.agent_code = f.agent_code)
GROUP BY grain, bucket
