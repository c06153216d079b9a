SELECT measure, series_id, bin_start, min_micro / 1e6 AS min_value, gap AS gap_hours, rate
FROM hours
WHERE span = 365
