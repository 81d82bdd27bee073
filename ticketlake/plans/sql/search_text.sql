SELECT CAST(row_number() OVER (ORDER BY score DESC, ticket_id) AS INTEGER) AS rank, ticket_id, score FROM (
  SELECT p.ticket_id, sum((p.n / p.doc_len) * ln(((SELECT count(*) FROM latest) + 1) / (d.df + 1.0))) AS score
  FROM (SELECT ticket_id, doc_len, term, count(*) AS n
        FROM (SELECT ticket_id, len(toks) AS doc_len, unnest(toks) AS term
              FROM (SELECT ticket_id, list_transform(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '\p{L}+'), lambda t: lower(t)) AS toks FROM latest))
        WHERE term IN ('vpn', 'outage') GROUP BY ALL) p
  JOIN (SELECT term, count(*) AS df FROM (SELECT DISTINCT ticket_id, term
        FROM (SELECT ticket_id, unnest(list_transform(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '\p{L}+'), lambda t: lower(t))) AS term FROM latest)
        WHERE term IN ('vpn', 'outage')) GROUP BY term) d USING (term)
  GROUP BY p.ticket_id HAVING sum((p.n / p.doc_len) * ln(((SELECT count(*) FROM latest) + 1) / (d.df + 1.0))) > 0
  ORDER BY score DESC, ticket_id LIMIT 10)
