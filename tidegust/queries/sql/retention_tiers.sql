SELECT table_name, series_id,
       CASE WHEN time >= TIMESTAMPTZ '2024-01-30 00:00:00+00' THEN 'hot'
            WHEN time >= TIMESTAMPTZ '2024-01-24 00:00:00+00' THEN 'cold'
            ELSE 'expired' END AS tier,
       count(*) AS row_count, min(time) AS oldest_time, max(time) AS newest_time
FROM sensor_rows
GROUP BY ALL
