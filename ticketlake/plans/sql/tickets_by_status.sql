SELECT status, count(*) AS total FROM fact GROUP BY status
