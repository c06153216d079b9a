WITH offers AS (
    SELECT measure, page_id, row_no,
           last(scalar_text ORDER BY column_no) FILTER (column_name IN ('source', 'sensorid'))
               AS series_id,
           epoch_us(try_cast(last(scalar_text ORDER BY column_no) FILTER (column_name = 'time')
               AS TIMESTAMP)) AS us,
           trim(last(scalar_text ORDER BY column_no) FILTER (column_name ^@ 'measure_value'), ' ')
               AS number
    FROM page_cells JOIN measure_catalog USING (measure)
    WHERE query_kind = 'readings'
    GROUP BY measure, page_id, row_no
)
SELECT measure, series_id, make_timestamptz(us) AS time, round(number::DOUBLE, 6) AS value, page_id
FROM offers o
WHERE us IS NOT NULL
  AND regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(number AS DOUBLE))
  AND NOT EXISTS (FROM readings r WHERE r.measure = o.measure AND r.us = o.us
                                    AND r.series_id IS NOT DISTINCT FROM o.series_id)
QUALIFY row_number() OVER (PARTITION BY measure, series_id, us ORDER BY page_id, row_no) = 1
