SELECT ticket_id, category_key, category_name FROM category
