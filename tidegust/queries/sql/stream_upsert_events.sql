SELECT * EXCLUDE (outcome) FROM merged_events
