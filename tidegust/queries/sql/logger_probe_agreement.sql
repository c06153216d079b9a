WITH logged AS (
    SELECT series_id, us, min(micro) AS micro FROM readings WHERE measure = 'watertemp' GROUP BY ALL
), probed AS (
    SELECT * FROM readings WHERE measure = 'watertemprt' AND series_id IS NOT NULL
)
SELECT series_id AS sensorid, DATE '1970-01-01' + day_no AS reading_date, count(*) AS probe_count,
       count(difference) AS matched_count, avg(difference) / 1e6 AS mean_difference,
       max(abs(difference)) / 1e6 AS max_abs_difference
FROM (
    SELECT p.series_id, day_no, if(p.us - l.us <= 3600000000, p.micro - l.micro, NULL) AS difference
    FROM probed p ASOF LEFT JOIN logged l ON p.series_id = l.series_id AND p.us >= l.us
)
GROUP BY series_id, day_no
HAVING count(difference) > 0
