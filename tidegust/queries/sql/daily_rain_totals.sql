SELECT series_id, DATE '1970-01-01' + day_no AS reading_date,
       coalesce(sum(rise) FILTER (rise > 0), 0) / 1e8 AS rain_inches,
       count(*) FILTER (rise < 0) AS reset_count, count(*) AS hour_count
FROM (
    SELECT series_id, day_no,
           min(micro) - lag(min(micro)) OVER (PARTITION BY series_id ORDER BY hour_no) AS rise
    FROM readings WHERE measure = 'rain' AND micro >= 0 GROUP BY series_id, day_no, hour_no
)
GROUP BY series_id, day_no
