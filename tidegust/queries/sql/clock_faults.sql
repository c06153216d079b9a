SELECT table_name, series_id, if(delay < 0, 'ahead', 'reset') AS fault, count(*) AS row_count,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       max(abs(delay)) AS worst_seconds
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(time)) / 1e6 AS delay FROM sensor_rows)
WHERE delay NOT BETWEEN -60 AND 365 * 86400
GROUP BY ALL
