SELECT table_name, series_id, count(*) AS row_count, first(series_id) OVER alike AS usual_id,
       first(count(*)) OVER alike AS usual_row_count
FROM sensor_rows
GROUP BY table_name, series_id
WINDOW alike AS (PARTITION BY table_name, lower(trim(series_id, ' '))
                 ORDER BY count(*) DESC, series_id DESC)
QUALIFY series_id <> usual_id
