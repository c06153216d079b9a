SELECT CASE WHEN time < TIMESTAMPTZ '2024-01-24 00:00:00+00' THEN 'archive'
            WHEN time < TIMESTAMPTZ '2024-01-30 00:00:00+00' THEN 'cold'
            ELSE 'hot' END AS tier,
       measure, series_id,
       CASE WHEN time < TIMESTAMPTZ '2024-01-24 00:00:00+00'
            THEN make_timestamptz(hour_no * 3600000000) ELSE time END AS time,
       count(*) AS reading_count, sum(micro) / 1e6 AS sum_value,
       min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE ingested_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY 1, 2, 3, 4
