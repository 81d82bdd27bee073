, texts AS (
  SELECT ticket_id, ' ' || array_to_string(list_transform(regexp_extract_all(coalesce(subject, ''), '\p{L}+'), lambda t: lower(t)), '  ') || ' ' AS s,
         ' ' || array_to_string(list_transform(regexp_extract_all(coalesce(body, ''), '\p{L}+'), lambda t: lower(t)), '  ') || ' ' AS b,
         len(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '\p{L}+')) AS tokens
  FROM latest
),
hits AS (
  SELECT p.phrase, t.ticket_id, t.tokens, (len(s) - len(replace(s, p.phrase, '')) + len(b) - len(replace(b, p.phrase, ''))) // len(p.phrase) AS n
  FROM texts t, (VALUES (' nimbus  router '), (' outage  on  node '), (' vpn ')) p(phrase)
),
weights AS (
  SELECT ticket_id, CAST(n AS DOUBLE) / tokens * ln(((SELECT count(*) FROM latest) + 1.0) / (count(*) OVER (PARTITION BY phrase) + 1)) AS w
  FROM hits WHERE n > 0
)
SELECT CAST(row_number() OVER (ORDER BY sum(w) DESC, ticket_id) AS INTEGER) AS rank, ticket_id, sum(w) AS score
FROM weights GROUP BY ticket_id HAVING sum(w) > 0 ORDER BY score DESC, ticket_id LIMIT 10
