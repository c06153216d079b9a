WITH wet AS (
    SELECT (x // 86400000)::INT AS rain_day, count(*) AS station_count, avg(y) AS rain_y
    FROM rain_days GROUP BY x
), daily AS (
    SELECT series_id, day_no,
           sign(sum(micro)) * ((abs(sum(micro)) + count(*) * 5000) // (count(*) * 10000)) AS cents
    FROM readings WHERE measure = 'salinity' GROUP BY ALL
)
SELECT DATE '1970-01-01' + rain_day AS event_date, series_id, station_count, rain_y,
       max(cents) FILTER (day_no < rain_day) / 100 AS salinity_before,
       max(cents) FILTER (day_no > rain_day) / 100 AS salinity_after,
       round(salinity_after - salinity_before, 2) AS salinity_change
FROM wet JOIN daily ON day_no BETWEEN rain_day - 1 AND rain_day + 1
GROUP BY rain_day, series_id, station_count, rain_y
