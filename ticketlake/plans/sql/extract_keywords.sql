SELECT ticket_id, CAST(rank AS INTEGER) AS rank, term, score FROM (
  SELECT ticket_id, term, score, row_number() OVER (PARTITION BY ticket_id ORDER BY score DESC, term) AS rank FROM (
    SELECT t.ticket_id, t.term, (t.n / t.doc_len) * ln((SELECT count(*) FROM latest WHERE body IS NOT NULL) / d.df) AS score
    FROM (SELECT ticket_id, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY ticket_id) AS doc_len
          FROM (SELECT ticket_id, unnest(list_transform(regexp_extract_all(body, '\p{L}+'), lambda t: lower(t))) AS term FROM latest WHERE body IS NOT NULL)
          WHERE term NOT IN (SELECT term FROM lexicon WHERE kind = 'stopword')
          GROUP BY ticket_id, term) t
    JOIN (SELECT term, count(DISTINCT ticket_id) AS df
          FROM (SELECT ticket_id, unnest(list_transform(regexp_extract_all(body, '\p{L}+'), lambda t: lower(t))) AS term FROM latest WHERE body IS NOT NULL)
          WHERE term NOT IN (SELECT term FROM lexicon WHERE kind = 'stopword') GROUP BY term) d USING (term)))
WHERE rank <= 5
