WITH points AS (
    SELECT page_id, row_no, column_no, measure,
           unnest(json_extract(cell, '$.TimeSeriesValue[*]')) AS point,
           generate_subscripts(json_extract(cell, '$.TimeSeriesValue[*]'), 1)::INT AS point_no
    FROM page_cells WHERE cell_kind = 'series'
), owners AS (
    SELECT page_id, row_no, last(scalar_text ORDER BY column_no) AS series_id
    FROM page_cells WHERE column_name IN ('source', 'sensorid') GROUP BY ALL
)
SELECT page_id, row_no, column_no, point_no, measure, series_id,
       make_timestamptz(epoch_us(try_cast(point ->> 'Time' AS TIMESTAMP))) AS time,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(number AS DOUBLE)) THEN number::DOUBLE END AS value
FROM (SELECT *, trim(point ->> '$.Value.ScalarValue', ' ') AS number FROM points)
LEFT JOIN owners USING (page_id, row_no)
