SELECT ticket_id, source, user_id, email, name, department, location FROM submitter
