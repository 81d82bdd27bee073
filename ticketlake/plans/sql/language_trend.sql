SELECT CAST(year(f.created_at) AS INTEGER) AS year, CAST(month(f.created_at) AS INTEGER) AS month,
  monthname(f.created_at) AS month_name, f.language_code, count(*) AS ticket_count,
  avg(CAST(s.sentiment_score AS DOUBLE)) AS avg_sentiment
FROM fact f LEFT JOIN sentiment_score s USING (ticket_id) GROUP BY ALL
