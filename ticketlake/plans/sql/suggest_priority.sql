SELECT l.ticket_id, coalesce(k.label, p.priority_name) AS suggested_priority, k.label IS NOT NULL AS by_keyword
FROM latest l JOIN priority p USING (ticket_id)
LEFT JOIN (
  SELECT ticket_id, label FROM (
    SELECT g.ticket_id, v.label,
           CASE v.label WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 WHEN 'Very Low' THEN 5 END AS r
    FROM (SELECT ticket_id, unnest(list_transform(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '\p{L}+'),
                                                  lambda t: lower(t))) AS gram FROM latest) g
    JOIN (SELECT term, label FROM lexicon WHERE kind = 'urgency') v ON v.term = g.gram)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY r) = 1
) k USING (ticket_id)
