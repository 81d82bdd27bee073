SELECT grain, bucket, count(*) AS tickets
FROM (SELECT 'agent' AS grain, agent_code AS bucket FROM fact
      UNION ALL SELECT 'team', a.team FROM fact f LEFT JOIN agents a ON a.agent_code = f.agent_code
      UNION ALL SELECT 'category', category_name FROM fact
      UNION ALL SELECT 'language', language_code FROM fact) GROUP BY grain, bucket
