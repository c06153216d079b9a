SELECT measure, series_id, day_no * 86400000::BIGINT AS x, avg(cents) / 100 AS y,
       min(avg_value) AS lowest, count(*) AS hour_count
FROM hours JOIN measure_catalog USING (measure)
WHERE span = 30 AND avg_value < low_threshold AND previous_cents / 100 < low_threshold
GROUP BY measure, series_id, day_no
