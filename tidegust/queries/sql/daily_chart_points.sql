SELECT measure, series_id, DATE '1970-01-01' + day_no AS reading_date,
       min(time) AS first_time, first(value ORDER BY time, value) AS first_value,
       max(time) AS last_time, last(value ORDER BY time, value) AS last_value,
       first(time ORDER BY value, time) AS low_time, min(value) AS low_value,
       first(time ORDER BY value DESC, time) AS high_time, max(value) AS high_value
FROM readings
WHERE (SELECT as_of_us FROM clock) - us BETWEEN 0 AND 365 * 86400000000
GROUP BY measure, series_id, day_no
