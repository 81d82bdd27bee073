SELECT ticket_id, delivery_id, source, received_at, subject, priority_text, category_text FROM latest
