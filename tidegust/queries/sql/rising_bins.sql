SELECT series_id, bin_start, min_micro / 1e6 AS min_value, rise / 1e6 AS change,
       gap AS gap_hours, rate
FROM burst_hours
