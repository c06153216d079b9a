SELECT measure, series_id, bin_start, n AS reading_count, avg_value,
       make_timestamptz((hour_no - gap) * 3600000000) AS previous_bin,
       previous_cents / 100 AS previous_avg
FROM hours
WHERE span = 0
