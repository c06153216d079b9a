SELECT * FROM merged_events
