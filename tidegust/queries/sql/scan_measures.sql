SELECT measure, series_id, time, value, ingested_at FROM readings
