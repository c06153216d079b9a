SELECT DISTINCT measure, series_id, time, value, DATE '1970-01-01' + day_no AS reading_date
FROM readings
