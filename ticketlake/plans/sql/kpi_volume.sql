SELECT grain, bucket, count(*) AS tickets FROM (
  SELECT 'day' AS grain, strftime(created_at, '%Y-%m-%d') AS bucket FROM fact
  UNION ALL SELECT 'week', strftime(date_trunc('week', created_at), '%Y-%m-%d') FROM fact
  UNION ALL SELECT 'month', strftime(date_trunc('month', created_at), '%Y-%m-%d') FROM fact
  UNION ALL SELECT 'category', category_name FROM fact
  UNION ALL SELECT 'product', p.product_name FROM fact f LEFT JOIN product p USING (ticket_id)
  UNION ALL SELECT 'source', source FROM fact) GROUP BY grain, bucket
