SELECT bin_width, measure, series_id,
       make_timestamptz(floor(us / (minutes * 60e6))::BIGINT * minutes * 60000000) AS bin_start,
       count(*) AS reading_count, min(value) AS min_value, max(value) AS max_value,
       avg(micro) / 1e6 AS avg_value
FROM (
    SELECT *, unnest(['15m', '1h', '1d', '7d']) AS bin_width,
           unnest([15, 60, 1440, 10080]) AS minutes
    FROM readings
)
GROUP BY ALL
