SELECT ticket_id, positive_hits, negative_hits, sentiment_score FROM sentiment_score
