SELECT measure, series_id, bin_start, n AS reading_count, avg_value, min_micro / 1e6 AS min_value,
       max_micro / 1e6 AS max_value
FROM hours JOIN measure_catalog USING (measure)
WHERE span = 0 AND table_name = 'water_quality'
