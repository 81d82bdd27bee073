SELECT ticket_id, product_key, product_name FROM product
