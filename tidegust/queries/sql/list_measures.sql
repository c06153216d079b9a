SELECT measure, ordinal, table_name, series_column, measure_name, count(time) AS reading_count,
       count(DISTINCT [series_id]) FILTER (time IS NOT NULL) AS series_count,
       min(time) AS first_time, max(time) AS last_time
FROM measure_catalog LEFT JOIN readings USING (measure)
GROUP BY ALL
