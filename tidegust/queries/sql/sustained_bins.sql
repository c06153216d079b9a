SELECT series_id, bin_start, avg_value, previous_cents / 100 AS previous_avg,
       make_timestamptz(epoch_us(bin_start) - duration * 1000000) AS previous_qualifying_bin,
       duration AS duration_seconds
FROM windy_hours
WHERE span = 30
