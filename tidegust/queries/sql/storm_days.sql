SELECT series_id, DATE '1970-01-01' + day_no AS event_date, count(*) AS storm_hours,
       sum(rate) * 0.01 AS rain_y, max(wind) AS peak_wind
FROM (
    SELECT b.series_id, b.day_no, b.hour_no, b.rate, max(w.avg_value) AS wind
    FROM burst_hours b JOIN windy_hours w ON w.series_id IS NOT DISTINCT FROM b.series_id
    WHERE w.span = 365 AND abs(w.hour_no - b.hour_no) <= 3
    GROUP BY ALL
)
GROUP BY series_id, day_no
