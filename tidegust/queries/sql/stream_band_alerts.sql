WITH outside AS (
    SELECT measure, series_id, if(value < low_threshold, 'low', 'high') AS band, time, us,
           count(*) AS n, min(value) AS low, max(value) AS high
    FROM readings JOIN measure_catalog USING (measure)
    WHERE table_name IN ('weather_data', 'water_quality')
      AND (value < low_threshold OR value > high_threshold)
    GROUP BY ALL
), marked AS (
    SELECT *, us - lag(us) OVER (PARTITION BY measure, series_id, band ORDER BY us) > 5400000000
              AS opens
    FROM outside
)
SELECT measure, series_id, band, min(time) AS start_time, max(time) AS last_time,
       sum(n)::BIGINT AS reading_count, if(band = 'low', min(low), max(high)) AS worst_value
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY measure, series_id, band ORDER BY us)
              AS alert
    FROM marked
)
GROUP BY measure, series_id, band, alert
