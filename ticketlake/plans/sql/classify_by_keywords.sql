SELECT l.ticket_id, b.label AS suggested_category, coalesce(b.score, 0.0) AS top_score
FROM latest l LEFT JOIN (
  SELECT ticket_id, label, score FROM (
    SELECT g.ticket_id, v.label, sum(v.weight) AS score
    FROM (SELECT ticket_id, unnest(list_concat(toks, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))) AS gram
          FROM subject_tokens) g
    JOIN (SELECT term, label, weight FROM lexicon WHERE kind = 'category') v ON v.term = g.gram
    GROUP BY g.ticket_id, v.label)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY score DESC, label) = 1
) b USING (ticket_id)
