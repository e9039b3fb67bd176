SELECT * FROM loaded_event_lines
