SELECT ticket_id, priority_text, priority_name, priority_level, defaulted FROM priority
