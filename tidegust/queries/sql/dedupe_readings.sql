SELECT measure, series_id, time, last(value ORDER BY ingested_at, value) AS value,
       max(ingested_at) AS ingested_at, count(*) AS copies, count(DISTINCT micro) AS distinct_values
FROM readings
GROUP BY measure, series_id, time
