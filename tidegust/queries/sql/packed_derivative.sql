SELECT cell_id, measure, series_id, time,
       (low - lag(low) OVER cell)
           / ((epoch_us(time) - epoch_us(lag(time) OVER cell)) / 3600e6) AS rate
FROM (
    SELECT cell_id, measure, series_id, point.time AS time, min(point.value) AS low
    FROM (SELECT cell_id, measure, series_id, unnest(points) AS point FROM series_cells)
    WHERE point.time IS NOT NULL AND isfinite(point.value)
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY cell_id ORDER BY time)
QUALIFY rate IS NOT NULL
