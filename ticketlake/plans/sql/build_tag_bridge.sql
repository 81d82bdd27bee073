SELECT ticket_id, CAST(tag_key AS INTEGER) AS tag_key, tag_name, tag_order FROM bridge
