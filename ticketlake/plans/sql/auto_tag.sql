SELECT l.ticket_id, coalesce(t.tags, CAST([] AS VARCHAR[])) AS tags
FROM latest l LEFT JOIN (
  SELECT ticket_id, list(label ORDER BY pos, label) AS tags FROM (
    SELECT x.ticket_id, v.label, min(x.pos) AS pos
    FROM (SELECT ticket_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
          FROM (SELECT ticket_id, list_transform(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '\p{L}+'),
                                                 lambda t: lower(t)) AS toks FROM latest)) x
    JOIN (SELECT term, label FROM lexicon WHERE kind = 'tag') v ON v.term = x.tok
    GROUP BY x.ticket_id, v.label)
  GROUP BY ticket_id
) t USING (ticket_id)
