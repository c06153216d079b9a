WITH instants AS (
    SELECT measure, series_id, time, us, min(value) AS value
    FROM readings WHERE measure <> 'rain' GROUP BY ALL
), marked AS (
    SELECT *, coalesce(value <> lag(value) OVER series
                       OR us - lag(us) OVER series > 7200000000, true) AS opens
    FROM instants WINDOW series AS (PARTITION BY measure, series_id ORDER BY us)
)
SELECT measure, series_id, min(time) AS start_time, max(time) AS end_time, value,
       count(*) AS instant_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY measure, series_id ORDER BY us) AS run
    FROM marked
)
WHERE value <> 0
GROUP BY measure, series_id, run, value
HAVING count(*) >= 6 AND max(us) - min(us) >= 10800000000
