SELECT series_id, min(bin_start) AS start_time,
       make_timestamptz((max(hour_no) + 1) * 3600000000) AS end_time, count(*) AS hour_count,
       avg(cents) / 100 AS avg_value, max(cents) / 100 AS peak_value,
       first(bin_start ORDER BY cents DESC, hour_no) AS peak_time
FROM (
    SELECT *, hour_no - row_number() OVER (PARTITION BY series_id ORDER BY hour_no) AS island
    FROM hours WHERE span = 0 AND measure = 'wind' AND cents > 2000
)
GROUP BY series_id, island
HAVING count(*) >= 2
