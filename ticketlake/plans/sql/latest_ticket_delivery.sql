SELECT delivery_id, ticket_id, source, received_at, created_text, subject, body, priority_text,
  category_text, product_text, from_email, from_name, portal_user_id, api_user_id, api_user_email, api_user_name,
  department, location, tags, payload FROM latest
