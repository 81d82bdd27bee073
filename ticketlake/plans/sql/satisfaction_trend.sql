SELECT month, responses, avg_satisfaction, avg_satisfaction - lag(avg_satisfaction) OVER (ORDER BY month) AS change
FROM (SELECT strftime(closed_at, '%Y-%m') AS month, count(*) AS responses, avg(CAST(csat AS DOUBLE)) AS avg_satisfaction
      FROM fact WHERE status = 'Closed' AND csat IS NOT NULL GROUP BY 1) ORDER BY month
