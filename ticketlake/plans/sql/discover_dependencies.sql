, cells AS (
  SELECT row_id, col, val
  FROM (SELECT ticket_id AS row_id, CAST(COLUMNS(* EXCLUDE (subject, body, payload, tags)) AS VARCHAR) FROM latest)
  UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (row_id))))
),
candidate_keys AS (
  SELECT col FROM cells GROUP BY col HAVING count(val) = count(*) AND count(DISTINCT val) = count(*)
)
SELECT determinant, dependent
FROM (
  SELECT a.col AS determinant, b.col AS dependent, count(DISTINCT coalesce(b.val, chr(0))) AS n
  FROM cells a JOIN cells b USING (row_id)
  WHERE a.col <> b.col AND a.col NOT IN (SELECT col FROM candidate_keys)
  GROUP BY a.col, b.col, a.val
)
GROUP BY determinant, dependent HAVING max(n) = 1
