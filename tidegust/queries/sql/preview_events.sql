SELECT * FROM timed_events
