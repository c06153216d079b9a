SELECT cell_id, point_no, measure, series_id, point.time AS time, point.value AS value
FROM (
    SELECT *, unnest(points) AS point, generate_subscripts(points, 1)::INT AS point_no
    FROM series_cells
)
