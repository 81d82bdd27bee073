SELECT ticket_id, first_response_at, first_response_minutes, resolution_minutes, first_response_hours,
  resolution_hours FROM durations
