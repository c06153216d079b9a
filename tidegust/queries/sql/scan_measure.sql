SELECT measure, series_id, time, value, ingested_at
FROM readings
WHERE measure = 'wind' AND (SELECT as_of_us FROM clock) - us BETWEEN 0 AND 30 * 86400000000
