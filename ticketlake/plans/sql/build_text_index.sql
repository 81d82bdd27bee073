SELECT ticket_id, field, term, list(CAST(place AS INTEGER) ORDER BY place) AS positions
FROM (
  SELECT ticket_id, field, lower(unnest(toks)) AS term, generate_subscripts(toks, 1) AS place
  FROM (SELECT ticket_id, 'subject' AS field, regexp_extract_all(coalesce(subject, ''), '\p{L}+') AS toks FROM latest
        UNION ALL SELECT ticket_id, 'body', regexp_extract_all(coalesce(body, ''), '\p{L}+') FROM latest)
) GROUP BY ticket_id, field, term
